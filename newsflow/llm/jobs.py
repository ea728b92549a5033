"""Jobs over a folder of tables: each takes (spark, tables_dir) and returns its result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsflow.llm import align, minhash, neighbours, notices, packing, prefixes, quality, similar, tokens, toxicity, warc
from newsflow.llm.stage import stored
from newsflow.session import scratch_path
from newsflow.sources.tables import table_path


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page written to WARC archives and read back: what each capture holds or refers to."""
    path = scratch_path(spark, "warc")
    warc.write_pages(table(spark, tables_dir, "pages"), path)
    captures = warc.assemble_captures(warc.read_records(spark, path, payloads=False))
    return captures.select(
        F.col("metadata.fields")["page-id"].cast("long").alias("page_id"), F.col("response.payload_bytes").alias("payload_bytes"),
        F.col("response.payload_digest").alias("payload_digest"), F.col("response.record_type").alias("record_type"),
        F.col("revisited_page").cast("long").alias("refers_to"))


def find_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices in every document, exact and with typing errors."""
    found = notices.find_notices(table(spark, tables_dir, "documents").select("doc_id", "text"))
    exact = F.filter("notices", lambda n: n["edits"] == 0)
    labels = lambda x: F.array_join(F.array_sort(F.array_distinct(F.transform(x, lambda n: n["label"]))), ",")
    closeness = F.transform("notices", lambda n: 1 - n["edits"] / F.greatest(F.char_length(n["text"]), n["edits"] + 1))
    return found.select(
        "doc_id", "n_words", F.size(exact).cast("long").alias("n_base"),
        F.array_min(F.transform(exact, lambda n: n["word"])).alias("first_word"),
        F.array_max(F.transform(exact, lambda n: n["word"])).alias("last_word"),
        labels(exact).alias("base_labels"), labels(F.col("notices")).alias("labels"),
        F.coalesce(F.array_max(closeness), F.lit(0.0)).alias("score"), "notices")


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens: the place of each piece."""
    return packed_pieces(table(spark, tables_dir, "documents"))


def packed_pieces(docs: DataFrame, vocabulary: str = "byte_bpe_50k.json") -> DataFrame:
    """The place of each piece of ``docs`` in sequences of 1024 tokens, with a checksum of its ids."""
    pieces = packing.token_pieces(docs, tokens.read_vocabulary(vocabulary))
    narrow = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return packing.pack(stored(narrow, "token-pieces"), order=("doc_id", "piece", "length", "ids_crc32"))


def judge_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures of every document and whether the quality rules keep it."""
    judged = quality.judge_quality(table(spark, tables_dir, "documents").select("doc_id", "text", "lang"), table(spark, tables_dir, "labels"))
    return judged.select("doc_id", *quality.MEASURES, "base_failed", "kept", "rejected_by")


def encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document encoded with a word vocabulary and decoded again, as digests."""
    definition = tokens.read_vocabulary("word_bpe_49k.json")
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    decoded = tokens.decode(tokens.encode(docs, definition), definition)
    return decoded.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"), F.sha2(F.array_join("token_ids", " "), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document; a fifth of the labels is held out from learning."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    index = toxicity.fit(docs, table(spark, tables_dir, "labels").filter(~held_out))
    return toxicity.score(docs, index).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "evidence")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors found for every hundredth vector."""
    return neighbours.search(table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def join_similar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return similar.join_similar(table(spark, tables_dir, "documents"))


def share_prefixes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trie of all conversations, each of which takes its first turns from the first of its hundred."""
    return prefixes.prefix_trie(prefixes.branch(prefixes.conversation_keys(table(spark, tables_dir, "conversations"))))


def align_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How two tokenizers cut every document, and how usual the ends are that they share."""
    return align.alignment_statistics(table(spark, tables_dir, "documents"))


def find_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies of each document, by MinHash, and the one document that stays of each group."""
    return minhash.near_copies(table(spark, tables_dir, "documents"))
