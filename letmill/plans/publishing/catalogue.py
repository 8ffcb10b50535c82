"""Deduplicated catalogue of available homes, with attributes merged across agencies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    isnull,
    max_by,
    min_by,
    struct,
    when,
)

from letmill.functions.text import has_text
from letmill.operators.archive import (
    ARRIVAL_ORDER,
    has_plausible_rent,
    is_available,
    get_latest_rows,
    sightings,
)
from letmill.operators.crawls import get_archive_crawls, get_latest_crawls
from letmill.operators.rows import skew_join
from letmill.plans.market.matching import assign_clusters
from letmill.schemas import CRAWL_KEY, HOME_KEY
from letmill.sources.tables import read_table
from letmill.workspace import materialize, resolve_output_folder, prepare_output_path

HOME_ATTRIBUTES = (
    "city",
    "zipcode",
    "street",
    "streetnr",
    "propertytype",
    "bedrooms",
    "livingsurface",
    "energylabel",
)


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(prepare_output_path(df.sparkSession, path))
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _aggregate_cluster_attributes(homes: DataFrame) -> DataFrame:
    """Return each cluster's latest populated value per attribute, distinct photo count and earliest `first_seen`."""
    is_populated = {name: has_text(name) for name in HOME_ATTRIBUTES} | {
        "livingsurface": col("livingsurface") > 0
    }
    latest_values = (
        max_by(name, when(is_populated[name], struct(*ARRIVAL_ORDER))).alias(name)
        for name in HOME_ATTRIBUTES
    )
    attributes = homes.groupBy("cluster_id").agg(
        *latest_values, F.min("first_seen").alias("first_seen")
    )
    photos = homes.select("cluster_id", explode("photos").alias("photo")).filter(
        has_text("photo")
    )
    photo_counts = photos.groupBy("cluster_id").agg(
        count_distinct("photo").alias("photo_count")
    )
    return attributes.join(photo_counts, "cluster_id", "left").fillna(
        {"photo_count": 0}
    )


def home_catalogue(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write and return `catalogue`: one row per listing cluster with a current offer, showing its cheapest offer.

    An offer is a home marked available in its source's latest archived crawl. All offers are written to
    `offers` with their `cluster_id`. Implausible rents are set to null.
    """
    output_dir = resolve_output_folder(spark, out_dir, "home_catalogue")
    archive = read_table(spark, data_dir, "listing_archive")
    homes = materialize(
        get_latest_rows(archive, *HOME_ATTRIBUTES, "photos").join(
            assign_clusters(archive), HOME_KEY
        )
    )

    latest_crawls = get_latest_crawls(
        get_archive_crawls(read_table(spark, data_dir, "crawls"))
    )
    available = sightings(
        skew_join(archive, latest_crawls, CRAWL_KEY, "left_semi"),
        "status",
        "url",
        "price",
    ).filter(is_available())
    offers = available.select(
        *HOME_KEY,
        "crawl_id",
        "url",
        when(has_plausible_rent(), col("price")).alias("price"),
    )
    offers = _write_and_reload(
        offers.join(homes.select(*HOME_KEY, "cluster_id"), HOME_KEY),
        f"{output_dir}/offers",
    )

    cheapest_offer = min_by(
        struct(*HOME_KEY, "url", "price"), struct(isnull("price"), "price", *HOME_KEY)
    )
    clusters = offers.groupBy("cluster_id").agg(
        count("*").alias("offers"), cheapest_offer.alias("cheapest")
    )
    catalogue = clusters.join(_aggregate_cluster_attributes(homes), "cluster_id")
    catalogue = catalogue.select(
        "cluster_id",
        "offers",
        "cheapest.*",
        *HOME_ATTRIBUTES,
        "photo_count",
        "first_seen",
    )
    return _write_and_reload(catalogue, f"{output_dir}/catalogue")
