"""Training, persistence and scoring of the global load model and per-state residual models."""
