SELECT ['State_Code', 'Timestamp_UTC', 'Gross_Load_MW', 'Hour_Of_Day', 'Day_Of_Week', 'Is_Weekend',
        'Is_Holiday_State', 'Avg_Temp_C', 'Temp_Change_6H', 'Avg_Humidity_Pct']
