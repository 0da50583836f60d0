"""Jobs that apply each operator to a full table in a corpus directory.

The directory contains ``documents.parquet`` (doc_id, text, lang, source, n_chars),
``pages.parquet`` (page_id, url, html) and ``benchmark.parquet`` (item_id, text). ``vocabularies``
is the directory of tokenizer files and defaults to TOKENIZER_DIR.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slotcast.llm.decontamination import find_leaks, split_items
from slotcast.llm.html_extraction import BlockLabeller
from slotcast.llm.jaccard import jaccard_groups
from slotcast.llm.language_id import LanguageIdentifier
from slotcast.llm.line_dedup import remove_duplicate_blocks
from slotcast.llm.lm_scoring import CorpusModel
from slotcast.llm.packing import pack_documents
from slotcast.llm.page_archive import archive_pages, read_archived_pages
from slotcast.llm.piece_lattice import PieceVocabulary
from slotcast.llm.quality import clean_lines
from slotcast.llm.token_store import TokenStore, write_token_store
from slotcast.llm.tokenizing import vocabulary_path
from slotcast.sources.folders import ScratchFolder


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet(f"{source}/{name}.parquet")


def load_language_vocabulary(vocabularies: str | None = None) -> PieceVocabulary:
    """Load the public SentencePiece vocabulary used for language identification."""
    return PieceVocabulary.from_sentencepiece(
        vocabulary_path("piece_bpe_32k.model", vocabularies)
    )


def pack_for_training(docs: DataFrame, vocabularies: str | None = None) -> DataFrame:
    """Pack byte-level BPE ids into 1,024-token sequences, with a checksum per document piece."""
    tokenizer_path = vocabulary_path("byte_bpe_50k.json", vocabularies)
    pieces = pack_documents(docs, tokenizer_path, end_id=0, sequence_length=1024)
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def near_duplicate_groups(spark: SparkSession, source: str) -> DataFrame:
    """Cluster documents by Jaccard similarity of at least 0.85 on four-word shingles."""
    groups = jaccard_groups(
        read_table(spark, source, "documents"), shingle_words=4, threshold=0.85
    )
    return groups.select("doc_id", "n_shingles", "component_id", "n_links")


def stored_token_ids(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    vocabularies: str | None = None,
) -> DataFrame:
    """Write all documents to a token store, then look up each one's offset and checksum by key.

    Without ``output``, the store is temporary and lasts until the application ends.
    """
    docs = read_table(spark, source, "documents")
    output_dir = output or ScratchFolder(spark).path
    write_token_store(
        docs, output_dir, vocabulary_path("word_bpe_49k.json", vocabularies), end_id=2
    )
    stored_tokens = TokenStore.open(output_dir).fetch(docs)
    return stored_tokens.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def language_model_scores(spark: SparkSession, source: str) -> DataFrame:
    """Compute each document's log probability under a model trained on six of seven folds."""
    docs = read_table(spark, source, "documents")
    held_out = _is_held_out(folds=7)
    model = CorpusModel.fit(docs.filter(~held_out))
    train_tokens = F.lit(model.lexicon.total_tokens).cast("long").alias("train_tokens")
    return model.score(docs).select(
        "doc_id", held_out, "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def packed_pieces(
    spark: SparkSession, source: str, vocabularies: str | None = None
) -> DataFrame:
    """Return the position of each document piece in the packed sequences."""
    return pack_for_training(read_table(spark, source, "documents"), vocabularies).drop(
        "ids"
    )


def deduplicated_lines(spark: SparkSession, source: str) -> DataFrame:
    """Remove blocks of lines that already appear in an earlier document."""
    cleaned = remove_duplicate_blocks(read_table(spark, source, "documents"))
    return cleaned.select("doc_id", "text", "n_removed_lines", "removed_blocks")


def identified_languages(
    spark: SparkSession, source: str, vocabularies: str | None = None
) -> DataFrame:
    """Predict each document's language with a model trained on three of four folds."""
    docs = read_table(spark, source, "documents")
    held_out = _is_held_out(folds=4)
    model = LanguageIdentifier.fit(
        docs.filter(~held_out), load_language_vocabulary(vocabularies)
    )
    return model.identify(docs).select("doc_id", held_out, "lang_pred", "score")


def archived_pages(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write all pages to web archives, then read them back and return the record metadata.

    Without ``output``, the archives are temporary and last until the application ends.
    """
    output_dir = output or ScratchFolder(spark).path
    archive_pages(read_table(spark, source, "pages"), output_dir)
    return read_archived_pages(spark, output_dir).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def benchmark_leaks(spark: SparkSession, source: str) -> DataFrame:
    """Return every (document, benchmark item) pair where the document contains the item."""
    items = split_items(read_table(spark, source, "benchmark"))
    return find_leaks(read_table(spark, source, "documents"), items).drop("row_key")


def quality_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's quality metrics, line-cleaning statistics and keep/drop decision."""
    docs = read_table(spark, source, "documents").select("doc_id", "text")
    return clean_lines(docs).drop("text", "clean_text")


def main_texts(spark: SparkSession, source: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = read_table(spark, source, "pages")
    return (
        BlockLabeller.fit(pages)
        .extract(pages)
        .select("page_id", "url", "text", "n_chars")
    )


def _is_held_out(folds: int) -> Column:
    """Flag documents in the held-out fold. Documents with a null id are never held out."""
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds
    return fold.eqNullSafe(2).alias("held_out")
