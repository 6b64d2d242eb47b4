"""Read and write factor models in MLlib's ``ALSModel`` format, which supports only 32-bit ids.

An id map with columns ``side, id, exported_id`` maps the model's 32-bit ids to the original ids.
"""

import time
import uuid

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.model import FactorModel
from tastemill.sources.folders import Folder

ID_MAP_SCHEMA = "side string, id bigint, exported_id int"
# File inside an exported model that holds the relative path to the id map. MLlib ignores it.
ID_MAP_POINTER = "idMap.json"


def is_mllib_model(folder: Folder) -> bool:
    return (folder / "userFactors").exists()


def write_mllib_model(model: FactorModel, id_map: DataFrame, folder: Folder) -> None:
    """Write ``model`` in the format of ``ALSModel.load``, with ``id_map`` next to it. The map must cover every vector.

    The format is single precision, so double-precision vectors are rounded. The model scores the columns ``user``
    and ``item``, which hold exported ids.
    """
    id_map.write.partitionBy("side").parquet((folder / "id_map").path)
    stored_map = read_id_map(folder / "id_map")
    model_folder = folder / "model"
    for side, vectors in model.sides().items():
        mapped_vectors = vectors.select("id", "features").join(
            _id_map_for_side(stored_map, side), "id"
        )
        factors = mapped_vectors.select(
            F.col("exported_id").alias("id"), F.col("features").cast("array<float>")
        )
        factors.write.parquet((model_folder / f"{side}Factors").path)
    metadata = {
        "class": "org.apache.spark.ml.recommendation.ALSModel",
        "timestamp": time.time_ns() // 1_000_000,
        "sparkVersion": folder.spark.version,
        "uid": f"als_{uuid.uuid4().hex[:12]}",
        "paramMap": {"userCol": "user", "itemCol": "item", "coldStartStrategy": "nan"},
        "defaultParamMap": {},
        "rank": model.rank,
    }
    (model_folder / "metadata" / "part-00000").record(lambda: metadata, indent=None)
    (model_folder / ID_MAP_POINTER).record(lambda: "../id_map")


def read_id_map(folder: Folder) -> DataFrame:
    return folder.spark.read.schema(ID_MAP_SCHEMA).parquet(folder.path)


def read_mllib_model(folder: Folder, id_map: DataFrame | None = None) -> FactorModel:
    """Read a saved ``ALSModel`` of any rank as ``id, exported_id, features``, including invalid vectors.

    Without ``id_map``, a model written by ``write_mllib_model`` uses the map saved next to it, and any other model
    keeps its MLlib ids. Raises ``ValueError`` if the map would drop, duplicate or merge vectors.
    """
    als_model = ALSModel.load(folder.path)
    if id_map is None and (folder / ID_MAP_POINTER).exists():
        id_map = read_id_map(folder / (folder / ID_MAP_POINTER).read_json())

    def restore_ids(side: str, factors: DataFrame) -> DataFrame:
        exported = factors.select(F.col("id").alias("exported_id"), "features")
        if id_map is None:
            return exported.select(F.col("exported_id").cast("bigint").alias("id"), "*")
        vectors = exported.join(
            _id_map_for_side(id_map, side), "exported_id", "left"
        ).select("id", "exported_id", "features")
        n_rows, n_ids = vectors.agg(F.count("*"), F.count_distinct("id")).first()
        if not n_rows == n_ids == exported.count():
            raise ValueError(
                f"the id map does not give each {side} of {folder.path} one id of its own"
            )
        return vectors

    return FactorModel(
        restore_ids("user", als_model.userFactors),
        restore_ids("item", als_model.itemFactors),
        als_model.rank,
    )


def _id_map_for_side(id_map: DataFrame, side: str) -> DataFrame:
    return id_map.filter(F.col("side") == side).select("id", "exported_id")
