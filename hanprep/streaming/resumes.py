"""Résumé files taken in as they reach a folder, each once, to typed facts.

The stream's checkpoint remembers which files were read, and stored replies
which documents were asked about, so a stop at any point repeats neither.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hanprep.operators.generation import GenerationSettings
from hanprep.plans.resumes import EXTRACTION_SETTINGS, RESUME_PROMPT, extraction_run
from hanprep.sources.files import DOCUMENT_NAME, decode_pages

FILE_COLUMNS = "path string, modificationTime timestamp, length long, content binary"


def take_in_resumes(spark: SparkSession, folder: str, work: str, decoder: Callable[[bytes], list[str]],
                    backend, model: str, prompt: str = RESUME_PROMPT,
                    settings: GenerationSettings = EXTRACTION_SETTINGS,
                    name_pattern: str = DOCUMENT_NAME, files_per_batch: int = 100_000) -> DataFrame:
    """Ask for the facts of every file that is new in ``folder``, and return those of all so far.

    Replies, page counts and the stream's progress are kept under ``work``.
    Columns: ``doc_id``, ``pages``, ``reply`` and the four typed facts with ``parsed``.
    """
    def take_in(batch: DataFrame, batch_id: int) -> None:
        path = f"{work}/pages/batch={batch_id}"
        decode_pages(batch, decoder, name_pattern).write.mode("overwrite").parquet(path)
        extraction_run(batch.sparkSession.read.parquet(path), backend, f"{work}/replies", model, prompt, settings)

    files = (spark.readStream.format("binaryFile").schema(FILE_COLUMNS)
             .option("recursiveFileLookup", True).option("maxFilesPerTrigger", files_per_batch).load(folder))
    (files.writeStream.foreachBatch(take_in).option("checkpointLocation", f"{work}/_checkpoint")
     .trigger(availableNow=True).start().awaitTermination())
    pages = spark.read.option("basePath", f"{work}/pages").parquet(f"{work}/pages/batch=*")
    counts = pages.groupBy("doc_id").agg(F.count(F.lit(1)).cast("int").alias("pages"))
    nothing_new = pages.limit(0).drop("batch")
    return counts.join(extraction_run(nothing_new, backend, f"{work}/replies", model, prompt, settings), "doc_id")
