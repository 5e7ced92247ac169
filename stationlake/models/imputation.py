"""Impute missing mean temperatures from the monthly minimum and maximum."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from stationlake.functions.common import rounded
from stationlake.models.linear import (
    EvaluationResult,
    error_report,
    compute_gram_matrices,
    predict,
    solve_normal_equations,
)
from stationlake.operators.monthly import (
    explode_non_null_months,
    plausible_temperature,
    build_year_grid,
)
from stationlake.schemas import READING_KEY
from stationlake.workspace import checkpoint

# Number of training months at which a station's bias estimate is shrunk by half.
SHRINKAGE_MONTHS = 120


def impute_mean_temperature(
    readings: DataFrame, test_every: int = 5
) -> EvaluationResult:
    """Predict ``tavg`` where it is missing (``imputed``) and in every ``test_every``-th year (``test``).

    The prediction is the midpoint of ``tmin`` and ``tmax``, plus a deviation linear in their range, plus a
    per-station bias. Both terms are fitted on non-test years, using months where ``tavg`` lies within that range.
    """
    temperatures = {
        name: plausible_temperature(name) for name in ("tmin", "tmax", "tavg")
    }
    grid = checkpoint(build_year_grid(readings, **temperatures))
    midpoint = (col("tmin") + col("tmax")) / 2
    temp_range = F.abs(col("tmax") - col("tmin"))
    is_test_year = col("year") % test_every == 0
    deviation = col("tavg") - midpoint
    model_index = lit(0)

    training = explode_non_null_months(
        grid.filter(~is_test_year), *temperatures
    ).filter(F.abs(deviation) <= temp_range / 2)
    [gram] = compute_gram_matrices(training, [temp_range], deviation, model_index, 1)
    expected_deviation = predict(
        [solve_normal_equations(gram)], [temp_range], model_index
    )
    biases = training.groupBy("station_id").agg(
        (F.sum(deviation - expected_deviation) / (count("*") + SHRINKAGE_MONTHS)).alias(
            "bias"
        )
    )

    months = explode_non_null_months(
        grid.join(biases, "station_id", "left"), *temperatures
    ).dropna(subset="tmax")
    predictions = checkpoint(
        months.filter(col("tavg").isNull() | is_test_year).select(
            *READING_KEY,
            when(col("tavg").isNull(), "imputed").otherwise("test").alias("role"),
            rounded("tavg").alias("observed"),
            rounded(midpoint + expected_deviation + coalesce("bias", lit(0.0))).alias(
                "predicted"
            ),
            midpoint.alias("midpoint"),
        )
    )
    return EvaluationResult(
        predictions.drop("midpoint"), error_report(predictions, col("midpoint"))
    )
