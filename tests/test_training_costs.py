"""Tests that large global model fits do not repeat one-time work per use or per row."""

import numpy as np
import pytest
from loadloom.models.state_profiles import PROFILE_FEATURES, StateProfiles


def test_profiles_are_rounded_before_join(spark):
    profile = "A", 1 / 3, {7: 2 / 3}, -1 / 7
    schema = "state_code string, state_step double, hour_steps map<int, double>, state_swing double"
    input_df = spark.range(3).selectExpr(
        "if(id < 2, 'A', 'B') state_code", "int(7 + id) hour_of_day"
    )
    enriched_df = StateProfiles(spark.createDataFrame([profile], schema)).add_to(
        input_df
    )
    assert enriched_df.orderBy("hour_of_day").select(*PROFILE_FEATURES).collect() == [
        (0.333333, 0.666667, -0.142857),
        (0.333333, 0.0, -0.142857),
        (0.0, 0.0, 0.0),
    ]
    plan_above_join, _ = (
        enriched_df._jdf.queryExecution().optimizedPlan().toString().split("Join", 1)
    )
    assert "round(" not in plan_above_join
