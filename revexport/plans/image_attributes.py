"""Alternative text and title of each article's master image, decoded from its stored attributes."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revexport.functions.attributes import string_attributes
from revexport.operators.fields import attach_field
from revexport.plans.components import ARTICLE, component_keys, reduced_field
from revexport.session import fresh_dir, materialize, ship_package
from revexport.sources.tables import SourceTables


def image_attributes(tables: SourceTables) -> DataFrame:
    """``nid, vid, fid, image_alt, image_title`` of articles with a master image, with ``raw`` and ``malformed``."""
    ship_package(tables.spark)

    @F.pandas_udf("alt string, title string, malformed boolean")
    def decoded(raw: pd.Series) -> pd.DataFrame:
        found = [{} if r is None else string_attributes(r) for r in raw]
        rows = [((f or {}).get("alt"), (f or {}).get("title"), f is None) for f in found]
        return pd.DataFrame(rows, columns=["alt", "title", "malformed"])

    _, keys = component_keys(tables, ARTICLE)
    image = reduced_field(tables, "content_field_master_image")
    images = attach_field(keys, image, {"field_master_image_fid": "fid", "field_master_image_data": "raw"}).where("fid is not null")
    rows = images.select("nid", "vid", "fid", "raw", decoded("raw").alias("d"))
    return rows.select("nid", "vid", "fid", F.col("d.alt").alias("image_alt"), F.col("d.title").alias("image_title"), "raw", "d.malformed")


def master_image_attributes(spark: SparkSession, sf_dir: str, rejects: str | None = None) -> DataFrame:
    """The attributes of all master images; malformed ones are written to ``rejects`` (``nid, vid, raw``).

    Without a path, rejects go to a fresh folder under ``spark.checkpoint.dir``.
    """
    rows = materialize(image_attributes(SourceTables.parquet(spark, sf_dir)), spark, "image-attributes")
    rows.where("malformed").select("nid", "vid", "raw").write.parquet(rejects or fresh_dir(spark, "image-attribute-rejects"))
    return rows.drop("raw", "malformed")
