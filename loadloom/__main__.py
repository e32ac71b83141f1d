from loadloom.cli import main

main()
