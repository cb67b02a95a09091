"""Model inputs: the carrier index, the late-arrival label and the feature vector."""

from __future__ import annotations

from pyspark.ml.feature import StringIndexer, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skylane.functions.columns import late_label
from skylane.sources.schemas import FEATURE_COLUMNS, FEATURE_INPUTS


def fit_carrier_indexer(df: DataFrame, handle_invalid: str = "error") -> StringIndexerModel:
    """Index carriers by falling frequency, ties in ascending code-point order.

    Fitting counts each distinct carrier once per task and sends only the
    distinct values with their counts to the driver. With
    ``handle_invalid="keep"`` carriers unseen in fitting get one extra index.
    """
    indexer = StringIndexer(
        inputCol="carrier", outputCol="carrier_index", stringOrderType="frequencyDesc", handleInvalid=handle_invalid
    )
    return indexer.fit(df.where(F.col("carrier").isNotNull()))


def carrier_index_table(flights: DataFrame, model: StringIndexerModel | None = None) -> DataFrame:
    """One row per distinct non-NULL carrier: its row count and index.

    The fitted indexer is applied to the per-carrier counts, so no list of
    carriers is built on the driver.
    """
    model = model or fit_carrier_indexer(flights)
    counts = flights.where(F.col("carrier").isNotNull()).groupBy("carrier").agg(F.count("*").alias("n"))
    return model.transform(counts).select("carrier", "n", "carrier_index")


def complete_feature_rows(df: DataFrame) -> DataFrame:
    """Rows where none of the six model inputs is NULL; out-of-range days stay."""
    cond = F.lit(True)
    for c in FEATURE_INPUTS:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def assemble(df: DataFrame, model: StringIndexerModel, keep: tuple[str, ...] = ()) -> DataFrame:
    """Carrier index, 0/1 label (unknown arrival is on time) and the feature vector.

    The vector holds, unscaled and in this order: day of month, weekday, carrier
    index, origin id, destination id, departure delay.
    """
    labelled = complete_feature_rows(df).select(
        *keep, *FEATURE_INPUTS, late_label("arr_delay").alias("label")
    )
    return with_vector(model.transform(labelled).select(*keep, *FEATURE_COLUMNS, "label"))


def with_vector(df: DataFrame) -> DataFrame:
    """Add the feature vector to rows that hold the six features as columns."""
    return VectorAssembler(inputCols=FEATURE_COLUMNS, outputCol="features").transform(df)


def feature_rows_table(assembled: DataFrame) -> DataFrame:
    """The assembled rows with the vector flattened to ``array<double>``."""
    return assembled.select(
        *FEATURE_COLUMNS, "label", vector_to_array("features").alias("features")
    )
