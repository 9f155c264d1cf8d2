"""Caching of a long job's completed stages, so that an interrupted run can resume."""

import json
import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import SparkSession

from mastlens.sources import files
from mastlens.sources.publishing import publish, time_stamp

log = logging.getLogger(__name__)

_STAGE_METADATA_FILE = "_STAGE.json"


@dataclass
class StageCache:
    """A sequence of cached stages, each of which writes to a directory named after it.

    ``basis`` is a fingerprint of the first stage's inputs. Each stage directory holds metadata with its fingerprint
    and file listing, so a single rename commits output and metadata together. A stage is skipped while both still
    match. Its stamp becomes the next stage's fingerprint, so rebuilding a stage invalidates all downstream stages.
    """

    spark: SparkSession
    folder: str
    basis: str

    def run(self, name: str, write_fn: Callable[[str], None]) -> str:
        """Build the stage with ``write_fn`` unless its cached output is valid, and return the output path."""
        path = f"{self.folder}/{name}"

        def write_with_metadata(staging_dir: str) -> None:
            write_fn(staging_dir)
            metadata = {
                "basis": self.basis,
                "files": files.list_folder(self.spark, staging_dir),
                "stamp": time_stamp(),
            }
            files.write_text(
                self.spark,
                f"{staging_dir}/{_STAGE_METADATA_FILE}",
                json.dumps(metadata),
            )

        metadata = self._record(path)
        if metadata and (metadata["basis"], metadata["files"]) == (
            self.basis,
            files.list_folder(self.spark, path),
        ):
            log.info("Stage %s was finished by an earlier run", name)
        else:
            publish(self.spark, path, write_with_metadata)
            metadata = self._record(path)
            log.info("Stage %s is published in %s", name, path)
        self.basis = metadata["stamp"]
        return path

    def _record(self, path: str) -> dict | None:
        metadata_path = f"{path}/{_STAGE_METADATA_FILE}"
        return (
            json.loads(files.read_text(self.spark, metadata_path))
            if files.exists(self.spark, metadata_path)
            else None
        )
