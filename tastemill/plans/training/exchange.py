"""Jobs that export and import factor models in MLlib format, for exchange with other Spark applications."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tastemill.model import FactorModel
from tastemill.operators.frames import union_with_label
from tastemill.operators.identifiers import assign_int32_ids
from tastemill.plans.inputs import InputTables
from tastemill.sources.folders import Folder
from tastemill.sources.mllib import read_id_map, read_mllib_model, write_mllib_model
from tastemill.sources.models import (
    ModelRegistry,
    find_invalid_vectors,
    new_version_name,
    drop_invalid_vectors,
)
from tastemill.sources.runs import Run
from tastemill.sources.scratch import scratch_scope


def exchange_factor_model(
    spark: SparkSession,
    tables_dir: str,
    *,
    out_dir: str | None = None,
    model_dir: str | None = None,
    registry_dir: str | None = None,
) -> DataFrame:
    """Export the model for scoring with plain Spark, then re-import it to show that the round trip is lossless.

    ``export/model`` is an ``ALSModel``. User and item IDs are each renumbered in ascending order, with the mapping
    written to ``export/id_map``. Rows with invalid vectors go to ``quarantine``. The imported model is saved as a
    new registry version without being promoted, and returned as ``side, id, exported_id, features``.
    """
    run = Run(
        spark,
        out_dir,
        "exchange_factor_model",
        tables_dir,
        model_dir=model_dir,
        registry_dir=registry_dir,
    )
    model = _quarantine_invalid_vectors(
        run, InputTables(spark, tables_dir).raw_model(model_dir)
    )

    def export_model(folder: Folder) -> None:
        with scratch_scope(spark):
            id_map = union_with_label(
                "side",
                {
                    side: assign_int32_ids(vectors)
                    for side, vectors in model.sides().items()
                },
            )
            write_mllib_model(model, id_map, folder)

    model_folder = (run / "export").once(export_model) / "model"
    return _save_imported_model(
        run, read_mllib_model(model_folder), model_folder, registry_dir
    )


def import_factor_model(
    spark: SparkSession,
    mllib_dir: str,
    *,
    out_dir: str | None = None,
    id_map_dir: str | None = None,
    registry_dir: str | None = None,
) -> DataFrame:
    """Import an ``ALSModel`` of any rank, saved by another Spark application, as a new registry version.

    ``id_map_dir`` is a Parquet table of ``side, id, exported_id``. If omitted, the model's IDs are used as is.
    Rows with invalid vectors go to ``quarantine``. The version is not promoted. Returns its vectors.
    """
    run = Run(
        spark,
        out_dir,
        "import_factor_model",
        mllib_dir,
        id_map_dir=id_map_dir,
        registry_dir=registry_dir,
    )
    source = Folder(spark, mllib_dir)
    model = read_mllib_model(
        source, None if id_map_dir is None else read_id_map(Folder(spark, id_map_dir))
    )
    return _save_imported_model(
        run, _quarantine_invalid_vectors(run, model), source, registry_dir
    )


def _quarantine_invalid_vectors(run: Folder, model: FactorModel) -> FactorModel:
    invalid_by_side = {
        side: find_invalid_vectors(vectors, model.rank)
        for side, vectors in model.sides().items()
    }
    (run / "quarantine").stage(lambda: union_with_label("side", invalid_by_side))
    return drop_invalid_vectors(model)


def _save_imported_model(
    run: Folder, model: FactorModel, source: Folder, registry_dir: str | None
) -> DataFrame:
    registry = ModelRegistry(
        run / "registry" if registry_dir is None else Folder(run.spark, registry_dir)
    )
    version = (run / "version.json").record(new_version_name)
    saved_model = registry.add(
        version, lambda: replace(model, params={"imported_from": source.path})
    )
    return union_with_label("side", saved_model.sides())
