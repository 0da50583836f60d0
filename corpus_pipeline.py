"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the corpus directory.
All stages except the last preserve their input columns. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotcast.llm.decontamination import drop_contaminated, split_items
from slotcast.llm.jaccard import drop_near_duplicates
from slotcast.llm.jobs import load_language_vocabulary, pack_for_training, read_table
from slotcast.llm.language_id import LanguageIdentifier
from slotcast.llm.line_dedup import remove_duplicate_blocks
from slotcast.sources.folders import materialize

MIN_LANGUAGE_SCORE = 0.65


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents confidently classified as one of the languages labelled in ``docs``.

    Documents whose text is null, empty or has no letters are dropped. Unlabelled documents are
    classified too, but if no document has a label, all of them are dropped.
    """
    model = LanguageIdentifier.fit(docs, load_language_vocabulary())
    scored_df = model.identify(_pack_passthrough_columns(docs))
    return _unpack_passthrough_columns(
        scored_df.filter(F.col("score") >= MIN_LANGUAGE_SCORE)
    )


def drop_copied_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove blocks of lines duplicated from an earlier document and update ``n_chars``.

    Documents left blank by the removal are dropped. All others are kept, even with null text or ID.
    """
    is_modified = F.col("n_removed_lines") > 0
    deduped_df = remove_duplicate_blocks(_pack_passthrough_columns(docs)).filter(
        ~is_modified | F.col("text").rlike(r"\S")
    )
    if "n_chars" in docs.columns:
        text_length = F.length("text").cast(docs.schema["n_chars"].dataType)
        n_chars = F.when(is_modified, text_length).otherwise(F.col("row.n_chars"))
        deduped_df = deduped_df.withColumn(
            "row", F.col("row").withField("n_chars", n_chars)
        )
    return _unpack_passthrough_columns(deduped_df)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (Jaccard 0.8 on five-word shingles).

    Identical rows are deduplicated. Documents without words are not clustered and are kept.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing an item from the benchmark table. Rows with null text are kept."""
    return drop_contaminated(docs, split_items(read_table(spark, sf_dir, "benchmark")))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences, one row per chunk. Null text counts as empty."""
    return pack_for_training(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_copied_lines),
    ("jaccard_join", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages, materializing intermediate results as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    for _, stage in cleaning_stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)


def _pack_passthrough_columns(docs: DataFrame) -> DataFrame:
    """Select ID and text, nesting the input columns in a struct so no stage can overwrite them."""
    passthrough = F.struct("*").withField("text", F.lit(""))
    return docs.select("doc_id", "text", passthrough.alias("row"))


def _unpack_passthrough_columns(rows: DataFrame) -> DataFrame:
    """Restore the original columns from the ``row`` struct, using the updated text."""
    return rows.select(
        F.col("row").withField("text", F.col("text")).alias("row")
    ).select("row.*")
