"""Feature attribution for anomalies detected by the model."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake import schemas
from sensorlake.model.encoding import CODE_COLUMNS
from sensorlake.model.scoring import Model, collect_forest

TIE_TOLERANCE = 1e-9


def explain_anomalies(readings: DataFrame, model: Model) -> DataFrame:
    """Return anomalies with `score`, `<feature>_credit` columns and the top feature as `reason`.

    Anomalies have short isolation paths. Each split's reduction in expected path length is
    attributed to its feature, so the contributions sum to the total reduction. Ties go to the
    feature listed first in the model.
    """
    forest = collect_forest(model.nodes, model.sample_size)
    names = [CODE_COLUMNS.get(feature, feature) for feature in model.features]
    credit_cols = [f"{name}_credit" for name in names]

    @F.arrow_udf(schemas.struct(**dict.fromkeys(credit_cols, schemas.DOUBLE)))
    def explain(*columns: pa.Array) -> pa.Array:
        contributions = forest.credits([column.to_numpy() for column in columns])
        return pa.StructArray.from_arrays(list(contributions.T), credit_cols)

    hits = (
        model.score(readings)
        .where("is_hit")
        .withColumn("_credits", explain(*model.features))
    )
    tie_cutoff = F.array_max(F.array(*credit_cols)) - TIE_TOLERANCE
    top_features = [
        F.when(F.col(col) >= tie_cutoff, name) for name, col in zip(names, credit_cols)
    ]
    explained = hits.select(*readings.columns, "score", "_credits.*")
    return explained.withColumn("reason", F.coalesce(*top_features))
