"""A training corpus from raw documents, in five stages.

Each stage takes (spark, docs, directory), where ``directory`` holds the tables of labels and
of the benchmark, and returns the documents it keeps, with their columns; the last returns
packed sequences. ``run`` applies all of them, writing each stage's result before the next reads it.
A stage's result reads files that the stage left in shared folders, so write it before the next
stage begins: that deletes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenlytics.llm import contamination, packing, quality
from screenlytics.llm.jobs import table
from screenlytics.llm.near_duplicates import near_duplicate_groups
from screenlytics.llm.repeated_text import remove_repeats
from screenlytics.session import release_shuffles, remove_folder, work_dir

# A passage of more than fifty words is long, however few bytes they take.
LONG_PASSAGE_WORDS = 51


_left_behind: list[str] = []


def _scratch(spark: SparkSession, docs: DataFrame, purpose: str) -> str:
    """A folder for the files of one stage. Those of earlier stages go, unless ``docs`` still reads them."""
    read = docs.inputFiles()
    for path in [path for path in _left_behind if not any(path in name for name in read)]:
        remove_folder(spark, path)
        _left_behind.remove(path)
    release_shuffles(spark)
    _left_behind.append(work_dir(spark, purpose))
    return _left_behind[-1]


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    return docs.join(dropped.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def good_documents(spark: SparkSession, docs: DataFrame, directory: str) -> DataFrame:
    """Drop documents that read like rejected text."""
    found = quality.classify(docs, table(spark, directory, "labels"), _scratch(spark, docs, "llm/pipeline-quality"))
    return _without(docs, found.where("not kept"))


def different_documents(spark: SparkSession, docs: DataFrame, directory: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    groups = near_duplicate_groups(docs, _scratch(spark, docs, "llm/pipeline-duplicates"))
    return _without(docs, groups.where("not kept"))


def texts_without_repeats(spark: SparkSession, docs: DataFrame, directory: str) -> DataFrame:
    """Take passages of over fifty words, or of 400 bytes, that occur more than once out of the texts.

    Documents keep their row even if no text is left.
    """
    carried = [c for c in docs.columns if c not in ("doc_id", "text")]
    cleaned = remove_repeats(docs, _scratch(spark, docs, "llm/pipeline-repeats"), carried=carried, words=LONG_PASSAGE_WORDS)
    columns = {c: F.col("others").getField(c) for c in carried} | {"doc_id": F.col("doc_id"), "text": F.col("kept_text")}
    if "n_chars" in columns:
        length = F.when(F.col("n_removed") == 0, columns["n_chars"]).otherwise(F.char_length("kept_text"))
        columns["n_chars"] = length.cast(docs.schema["n_chars"].dataType)
    return cleaned.select(*(columns[c].alias(c) for c in docs.columns))


def uncontaminated_documents(spark: SparkSession, docs: DataFrame, directory: str) -> DataFrame:
    """Drop documents that hold much of a benchmark."""
    found = contamination.contamination(docs, table(spark, directory, "benchmark"), _scratch(spark, docs, "llm/pipeline-contamination"))
    return _without(docs, found.where("contaminated"))


def packed_sequences(spark: SparkSession, docs: DataFrame, directory: str) -> DataFrame:
    """Pack what is left into sequences of at most 1024 ids."""
    _scratch(spark, docs, "llm/pipeline-packing")
    return packing.pack_documents(docs)


STAGES = [
    ("quality classifier", good_documents),
    ("near duplicates", different_documents),
    ("repeated passages", texts_without_repeats),
    ("benchmark decontamination", uncontaminated_documents),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, directory: str) -> DataFrame:
    """Apply all stages to the documents in ``directory``. Each stage's result is deleted once the next one's is written.

    Null texts count as empty. Empty texts pass the first four stages; repeated rows are near duplicates of
    each other. An empty table gives an empty result.
    """
    path = work_dir(spark, "llm/pipeline")
    docs = table(spark, directory, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, directory).write.parquet(f"{path}/{number}")
        docs = spark.read.parquet(f"{path}/{number}")
        if number:
            remove_folder(spark, f"{path}/{number - 1}")
    return docs
