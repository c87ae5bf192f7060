"""The operators applied to the tables of a folder, each with its production settings.

Every function takes a session and the folder that holds the tables as ``<name>.parquet``, reads the
whole table and returns one row per input row, piece or answer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tariffline.llm import decontaminate, language, token_files, toxicity
from tariffline.llm.ball_tree import largest_products, whole_numbers
from tariffline.llm.encoding import default_tokenizer, tokenizer_json
from tariffline.llm.katz import score_texts
from tariffline.llm.line_dedup import drop_repeated_lines
from tariffline.llm.middles import move_middles, restore_texts
from tariffline.llm.packing import pack_documents
from tariffline.llm.set_join import near_duplicate_groups
from tariffline.llm.token_counts import count_tokens
from tariffline.llm.url_rules import judge_urls, page_links
from tariffline.llm.whitening import fit, whiten
from tariffline.session import new_run_dir
from tariffline.sources.tables import read_table


def fold(modulus: int) -> Column:
    """The part, 0 to ``modulus`` - 1, that a document belongs to in a split by its id."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % modulus


def pack_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces in training sequences of 2048 word-level tokens."""
    definition = tokenizer_json(default_tokenizer("word_bpe_49k.json"))
    return (pack_documents(read_table(spark, folder, "documents"), definition, end_id=1)
            .select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"))


def predict_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language, learned from four fifths of the documents."""
    docs = read_table(spark, folder, "documents")
    model = language.train(docs, fold(5) != 0)
    return (language.identify(docs.select("doc_id", "text"), model)
            .select("doc_id", (fold(5) == 0).alias("held_out"), "lang_pred", "score"))


def write_and_read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the documents' word-level tokens to ORC files and describe what the files hold."""
    path = new_run_dir(spark, "token-files")
    definition = tokenizer_json(default_tokenizer("word_bpe_49k.json"))
    token_files.write_token_files(read_table(spark, folder, "documents"), definition, path, end_id=2)
    return token_files.with_checksums(token_files.read_token_files(spark, path))


def score_documents_for_toxicity(spark: SparkSession, folder: str, threshold: float = 0.7) -> DataFrame:
    """Each document's toxicity, learned from the labels of two thirds of the documents."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    model = toxicity.train(labels.where(fold(3) != 1), docs)
    return (toxicity.score_toxicity(docs.select("doc_id", "text"), model)
            .select("doc_id", (fold(3) == 1).alias("held_out"), F.col("toxicity").alias("score"),
                    (F.col("toxicity") >= threshold).cast("int").alias("predicted")))


def find_benchmark_texts(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document is verbatim benchmark text, and from which items."""
    found = decontaminate.find_matches(read_table(spark, folder, "documents").select("doc_id", "text"),
                                       read_table(spark, folder, "benchmark"))
    items = F.array_sort(F.array_distinct(F.filter(
        F.transform("matches", lambda m: m.item_id.cast("string")), lambda i: i.isNotNull())))
    return found.select("doc_id", "n_words", decontaminate.matched_words().alias("n_hit"), items.alias("items")).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def count_document_tokens(spark: SparkSession, folder: str, limit: int = 512) -> DataFrame:
    """Bytes and byte-level tokens of each document, and whether it exceeds ``limit`` tokens."""
    definition = tokenizer_json(default_tokenizer("byte_bpe_50k.json"))
    return (count_tokens(read_table(spark, folder, "documents"), definition)
            .withColumn("over_limit", F.col("n_tokens") > limit))


def judge_page_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which rule."""
    pages = read_table(spark, folder, "pages")
    return judge_urls(pages.select("page_id", "url"), page_links(pages)).select("page_id", "host", "path", "rule", "verdict")


def find_largest_products(spark: SparkSession, folder: str) -> DataFrame:
    """For every 50th vector, the five others with the largest inner product, in steps of 1/256."""
    vectors = (read_table(spark, folder, "embeddings")
               .select(F.col("vec_id").alias("id"), whole_numbers("embedding", 256).alias("vector")))
    return (largest_products(vectors, vectors.where(F.col("id") % 50 == 0))
            .select("query_id", "rank", F.col("id").alias("vec_id"), "score"))


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's number of shingles and its group of near duplicates."""
    return near_duplicate_groups(read_table(spark, folder, "documents").select("doc_id", "text"))


def score_documents_by_word_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's probability under a back-off model that learns from four fifths of the documents."""
    return (score_texts(read_table(spark, folder, "documents"), fold(5) != 1)
            .select("doc_id", (fold(5) == 1).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"))


def whiten_embeddings(spark: SparkSession, folder: str, components: int = 4) -> DataFrame:
    """Every vector, in steps of 1/256, along the strongest principal components of the distinct vectors."""
    vectors = (read_table(spark, folder, "embeddings")
               .select(F.col("vec_id").alias("id"), whole_numbers("embedding", 256).alias("vector")))
    fitted = fit(vectors, components)
    shares = F.array(*(F.lit(float(x)) for x in fitted.explained)) if fitted else F.array().cast("array<double>")
    return whiten(vectors, fitted).select(
        F.col("id").alias("vec_id"), "component", F.lit(fitted.n if fitted else 0).cast("long").alias("n"), "deviation",
        "whitened", F.get(shares, F.col("component") - 1).alias("explained"),
        F.lit(fitted.identity_error if fitted else 0.0).alias("identity_error"))


def drop_lines_of_other_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's number of lines, how many repeat a line of an earlier document, and a hash of the rest."""
    return (drop_repeated_lines(read_table(spark, folder, "documents"))
            .select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")))


def move_document_middles(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fill-in-the-middle form, with hashes of the result and of the text restored from it."""
    return (restore_texts(move_middles(read_table(spark, folder, "documents")))
            .select("doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars",
                    F.sha2("output", 256).alias("output_sha256"), F.sha2("text", 256).alias("restored_sha256")))
