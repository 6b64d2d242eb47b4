"""Output folders that hold the staged results of a job run."""

import hashlib
import json
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.sources.folders import Folder
from tastemill.sources.scratch import new_scratch_path
from tastemill.sources.stores import FileStore, KeyValueStore, open_store

log = logging.getLogger(__name__)

StoreLike = KeyValueStore | str | None
# Job settings that hold additional input paths.
INPUT_SETTINGS = ("model_dir", "id_map_dir")


class Run(Folder):
    """A job's output folder. Rerunning the job with the same folder resumes it.

    Without ``out_dir``, output is kept in the scratch folder until the application ends. A folder
    created by a different job, or with different settings or input files, is rejected so that stale
    stages are never reused.
    """

    def __init__(
        self,
        spark: SparkSession,
        out_dir: str | None,
        job: str,
        source: str,
        **settings: object,
    ):
        super().__init__(
            spark, new_scratch_path(spark).path if out_dir is None else out_dir
        )
        requested_config = json.loads(
            json.dumps({"job": job, "source": source, **settings}, default=str)
        )
        saved_config = (self / "run.json").record(lambda: requested_config)
        if saved_config != requested_config:
            raise ValueError(
                f"{self.path} holds the run {saved_config}; choose a new folder for {requested_config}"
            )
        if out_dir is not None:
            self._check_inputs(
                [
                    Folder(spark, path)
                    for path in (source, *map(settings.get, INPUT_SETTINGS))
                    if path
                ]
            )

    def store(self, store_or_address: StoreLike) -> KeyValueStore:
        """Resolve a store instance or address, defaulting to a file store inside this run's folder."""
        return (
            FileStore(self / "store")
            if store_or_address is None
            else open_store(self.spark, store_or_address)
        )

    def publish(
        self, store: KeyValueStore, payload: DataFrame, step: str = "published"
    ) -> int:
        """Publish ``payload`` unless this run already completed the step, and return the number of keys written."""
        n_keys = self._receipt(store, step).record(
            lambda: {"n_keys": store.publish(payload)}
        )["n_keys"]
        log.info("%s %d keys", step, n_keys)
        return n_keys

    def has_published(self, store: KeyValueStore, step: str = "published") -> bool:
        return self._receipt(store, step).exists()

    def _receipt(self, store: KeyValueStore, step: str) -> Folder:
        return (
            self
            / f"{step}-{hashlib.sha256(store.address.encode()).hexdigest()[:12]}.json"
        )

    def _check_inputs(self, inputs: list[Folder]) -> None:
        fingerprints = {
            folder.path: self._fingerprint(folder)
            for folder in inputs
            if folder.exists()
        }
        if (self / "inputs.json").record(lambda: fingerprints) != fingerprints:
            raise ValueError(
                f"the input files have changed since {self.path} was begun; choose a new folder"
            )

    def _fingerprint(self, folder: Folder) -> int | None:
        files = folder.files().filter(~F.col("path").startswith(f"{self.path}/"))
        return files.agg(F.bit_xor(F.xxhash64("*"))).first()[0]


class IncrementalRun(Run):
    """The output folder of an incremental job, whose inputs are expected to change between runs."""

    def _check_inputs(self, inputs: list[Folder]) -> None:
        """Skip the fingerprint check, since incremental jobs expect new input files."""
