"""Column names and types for hourly readings and their derived columns."""

STATE_COL = "state_code"
TIME_TEXT_COL = "timestamp_utc"
TIME_COL = "event_time"
LOAD_COL = "gross_load_mw"
TEMPERATURE_COL = "avg_temp_c"
TEMPERATURE_CHANGE_COL = "temp_change_6h"
HUMIDITY_COL = "avg_humidity_pct"
PREDICTION_COL = "predicted_load_mw"
LOG_PREDICTION_COL = "global_predicted_load_mw"

CALENDAR_COLS = ("hour_of_day", "day_of_week", "is_weekend", "is_holiday_state")
WEATHER_COLS = (TEMPERATURE_COL, TEMPERATURE_CHANGE_COL, HUMIDITY_COL)
MEASURE_COLS = (LOAD_COL, *WEATHER_COLS)
NUMERIC_COLS = (LOAD_COL, *CALENDAR_COLS, *WEATHER_COLS)

# Names and types of a reading's ten fields in the JSON and CSV wire formats.
WIRE_TYPES = {
    "State_Code": "string",
    "Timestamp_UTC": "string",
    "Gross_Load_MW": "double",
    "Hour_Of_Day": "int",
    "Day_Of_Week": "int",
    "Is_Weekend": "int",
    "Is_Holiday_State": "int",
    "Avg_Temp_C": "double",
    "Temp_Change_6H": "double",
    "Avg_Humidity_Pct": "double",
}
WIRE_KEY_BY_COL = {key.lower(): key for key in WIRE_TYPES}
BASE_COLS = tuple(WIRE_KEY_BY_COL)
BASE_DDL = ", ".join(
    f"{key.lower()} {data_type}" for key, data_type in WIRE_TYPES.items()
)

# Lag offsets and rolling window sizes, in rows.
LAGS = (1, 2, 3, 24, 168)
ROLLING_WINDOWS = (3, 24, 168)
LOOKBACK_ROWS = max(*LAGS, *ROLLING_WINDOWS)
LAG_COLS = {lag: f"load_lag_{lag}h" for lag in LAGS}
ROLLING_MEAN_COLS = {size: f"load_roll_mean_{size}h" for size in ROLLING_WINDOWS}
FEATURE_COLS = (*LAG_COLS.values(), *ROLLING_MEAN_COLS.values())
FEATURES_DDL = ", ".join(f"{name} double" for name in FEATURE_COLS)

MODEL_INPUT_COLS = (STATE_COL, *CALENDAR_COLS, *WEATHER_COLS, *FEATURE_COLS)
SCORE_COLS = ("global_pred", "residual_pred", PREDICTION_COL)
SCORES_DDL = ", ".join(f"{name} double" for name in SCORE_COLS)
