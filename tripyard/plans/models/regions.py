"""Predict a trip's region from its origin.

The model stores the most frequent region in each cell of a set of nested grids and predicts from
the finest cell with a confident label. This resolves boundaries between neighbouring cities where
data is dense and stays robust to label noise elsewhere.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    isnull,
    posexplode,
    struct,
    when,
)

from tripyard.functions.geo import point_cell_id
from tripyard.operators.joins import lookup_join
from tripyard.operators.locating import filter_valid_points
from tripyard.schemas import DOUBLE, INT, LONG, STRING, schema
from tripyard.sources.inputs import read_input
from tripyard.sources.scratch import measure
from tripyard.sources.table import Table
from tripyard.sources.warehouse import Warehouse

# Cells per degree, finest first. The last grid is one cell for the whole globe.
GRID_RESOLUTIONS = (10, 1, 0.1, 0)
# Thresholds for a cell of the finest grid to override its parent cell.
MIN_VOTES = 3
MIN_SHARE = 2 / 3
# One in every N labelled trips is held out as the test set.
HOLDOUT_ONE_IN = 5

log = logging.getLogger(__name__)


def region_model(warehouse: Warehouse) -> Table:
    """Return the table mapping cells to regions. ``level`` indexes ``GRID_RESOLUTIONS``."""
    return warehouse.table("region_model", schema(level=INT, cell=LONG, region=STRING))


def learn_regions(warehouse: Warehouse, trips: DataFrame) -> None:
    """Fit and save the model. ``trips`` must have valid origin coordinates and a region."""
    cells = posexplode(
        array(*(point_cell_id("origin", resolution) for resolution in GRID_RESOLUTIONS))
    )
    votes = trips.select("region", cells.alias("level", "cell")).groupBy(
        "level", "cell", "region"
    )
    top_region = F.min(struct(-col("count"), "region"))["region"]
    is_confident = (F.max("count") >= MIN_VOTES) & (
        F.max("count") > F.sum("count") * MIN_SHARE
    )
    cell_regions = (
        votes.count()
        .groupBy("level", "cell")
        .agg(top_region.alias("region"), is_confident.alias("is_clear"))
        .where(col("is_clear") | (col("level") > 0))
    )
    region_model(warehouse).replace(cell_regions)


def predict_regions(warehouse: Warehouse, trips: DataFrame) -> DataFrame:
    """Add ``predicted_region`` to trips with valid origin coordinates, using the saved model."""
    model = measure(region_model(warehouse).read())
    trips_with_cells = trips.withColumns(
        {
            f"cell_{level}": point_cell_id("origin", resolution)
            for level, resolution in enumerate(GRID_RESOLUTIONS)
        }
    )
    joined_df = trips_with_cells
    for level in range(len(GRID_RESOLUTIONS)):
        cell_regions = model.where(col("level") == level).select(
            col("cell").alias(f"cell_{level}"), col("region").alias(f"region_{level}")
        )
        joined_df = lookup_join(
            joined_df, cell_regions, [f"cell_{level}"], "left", census=trips_with_cells
        )
    finest_match = coalesce(
        *(f"region_{level}" for level in range(len(GRID_RESOLUTIONS)))
    )
    return joined_df.select(*trips.columns, finest_match.alias("predicted_region"))


def infer_missing_region(warehouse: Warehouse, trips: DataFrame) -> DataFrame:
    """Fit on the ``train`` split and predict regions for all splits, including ``unlabelled``.

    The accuracy on the held-out ``test`` split is logged and appended to ``region_model_scores``.
    """
    split = (
        when(isnull("region"), "unlabelled")
        .when(col("id") % HOLDOUT_ONE_IN == 0, "test")
        .otherwise("train")
    )
    origins = filter_valid_points(trips, "origin").select(
        "id", split.alias("role"), "region", "origin_lon", "origin_lat"
    )
    learn_regions(warehouse, origins.where(col("role") == "train"))
    predictions = predict_regions(warehouse, origins).drop("origin_lon", "origin_lat")

    is_correct = col("region").eqNullSafe(col("predicted_region"))
    metrics = predictions.where(col("role") == "test").agg(
        count("*").alias("test_trips"), avg(is_correct.cast("double")).alias("accuracy")
    )
    table = warehouse.table(
        "region_model_scores", schema(test_trips=LONG, accuracy=DOUBLE)
    )
    log.info("region model: %s", table.append(metrics).rows.first().asDict())
    return predictions


def run_infer_missing_region(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train the region model on the warehouse's trip origins and impute missing regions."""
    trips = read_input(spark, data_dir, "trips_ldw")
    return infer_missing_region(Warehouse(spark, output_dir), trips)
