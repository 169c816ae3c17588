"""Documents, embeddings, the vector store, vector search and retrieval jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import documents, ivf, knn, retrieval
from ..operators import vector_store as vs
from ..operators.chunking import chunk_documents, current_text_documents, latest_versions
from ..operators.documents import CHUNK
from ..operators.embedding import HashingEmbedder
from ..schemas import EMBEDDED_DOCUMENT
from ..session import read_table, work_location
from ..sinks import json_export
from ..sources.records import flat_records


# ---- documents -----------------------------------------------------------------------

def transaction_documents_table(spark: SparkSession, tables_dir: str, rejected_path: str | None = None) -> DataFrame:
    flat = flat_records(spark, tables_dir)
    out = rejected_path or work_location(spark, "rejected_transaction_documents")
    documents.rejected_transaction_documents(flat).write.mode("overwrite").parquet(out)
    return documents.transaction_documents(flat)


def region_insights_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return documents.region_insights(flat_records(spark, tables_dir))


def product_insights_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return documents.product_insights(flat_records(spark, tables_dir))


def union_corpus_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return documents.union_corpus(flat_records(spark, tables_dir))


def chunk_documents_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return chunk_documents(latest_versions(read_table(spark, tables_dir, "kb_files")))


def scan_text_documents_table(spark: SparkSession, tables_dir: str, prefix: str = "kb/") -> DataFrame:
    return current_text_documents(read_table(spark, tables_dir, "kb_files"), prefix)


def embed_documents_table(spark: SparkSession, tables_dir: str, dimension: int = 1024) -> DataFrame:
    rows = read_table(spark, tables_dir, "doc_vectors").select("document_id", "indexed_at", "text")
    return HashingEmbedder(dimension).embed(rows).select("document_id", "indexed_at", "embedding")


# ---- store -----------------------------------------------------------------------------

def normalize_vectors_table(spark: SparkSession, tables_dir: str, dimension: int = 64) -> DataFrame:
    rows = read_table(spark, tables_dir, "doc_vectors").select("document_id", "indexed_at", "embedding")
    good, bad = vs.normalize_vectors(rows, dimension)
    bad.write.mode("overwrite").parquet(work_location(spark, "rejected_vectors"))
    return good


def store_append_job(spark: SparkSession, tables_dir: str, store_path: str | None = None) -> DataFrame:
    path = store_path or work_location(spark, "store_append")
    bad = vs.store_append(read_table(spark, tables_dir, "doc_vectors"), path)
    bad.write.mode("overwrite").parquet(f"{path}_rejected")
    return vs.load_store(spark, path)


def store_upsert_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    base = work_location(spark, "store_upsert")
    store, bad = vs.store_upsert(None, read_table(spark, tables_dir, "doc_vectors"), f"{base}/v1")
    bad.write.mode("overwrite").parquet(f"{base}/rejected")
    return store


def store_roundtrip_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = work_location(spark, "store_roundtrip")
    vs.save_store(read_table(spark, tables_dir, "doc_vectors"), path)
    return vs.load_store(spark, path)


# ---- search ----------------------------------------------------------------------------

def knn_exact_table(spark: SparkSession, tables_dir: str, k: int = 5, rejected_path: str | None = None) -> DataFrame:
    """Hits among all valid store rows; the rejected ones are listed in ``rejected_path``."""
    _, bad = retrieval.knn_candidates(read_table(spark, tables_dir, "doc_vectors"))
    bad.write.mode("overwrite").parquet(rejected_path or work_location(spark, "rejected_vectors"))
    return retrieval.knn_exact(read_table(spark, tables_dir, "doc_vectors"),
                               read_table(spark, tables_dir, "search_requests"), k)


def build_ivf_cells_job(spark: SparkSession, tables_dir: str, cells: int = knn.DEFAULT_CELLS,
                        max_iter: int = knn.DEFAULT_ITERATIONS, seed: int = 42) -> DataFrame:
    index = work_location(spark, "ivf_index")
    assigned, bad = ivf.build_index(read_table(spark, tables_dir, "doc_vectors"), index, cells, max_iter, seed)
    assigned.write.mode("overwrite").parquet(f"{index}/assignments")
    bad.write.mode("overwrite").parquet(f"{index}/rejected")
    return spark.read.parquet(f"{index}/assignments")


def knn_approx_job(spark: SparkSession, tables_dir: str, k: int = 5, nprobe: int = knn.DEFAULT_NPROBE,
                   index_path: str | None = None) -> DataFrame:
    """Builds the index when no ``index_path`` is given, then searches it."""
    if index_path is None:
        index_path = work_location(spark, "ivf_index")
        _, bad = ivf.build_index(read_table(spark, tables_dir, "doc_vectors"), index_path)
        bad.write.mode("overwrite").parquet(f"{index_path}/rejected")
    queries = retrieval.knn_queries(read_table(spark, tables_dir, "search_requests"), k)
    return ivf.search(spark, index_path, queries, nprobe)


def semantic_search_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    hits, rejected = retrieval.semantic_search(read_table(spark, tables_dir, "doc_vectors"),
                                               read_table(spark, tables_dir, "search_requests"))
    rejected.select("query_id", "reason").write.mode("overwrite").parquet(work_location(spark, "rejected_requests"))
    return hits


def retrieval_context_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    requests = read_table(spark, tables_dir, "search_requests")
    hits, _ = retrieval.semantic_search(read_table(spark, tables_dir, "doc_vectors"), requests)
    accepted, _ = retrieval.prepare_requests(requests)
    return retrieval.retrieval_context(hits, accepted)


def search_text_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return retrieval.search_text(read_table(spark, tables_dir, "doc_vectors"),
                                 read_table(spark, tables_dir, "search_requests"))


# ---- index jobs ------------------------------------------------------------------------

def build_vector_index(spark: SparkSession, flat: DataFrame, store_path: str, export_path: str,
                       embedder: HashingEmbedder | None = None) -> DataFrame:
    """Lake rows -> transaction and summary documents -> embeddings -> saved store and JSON export."""
    embedder = embedder or HashingEmbedder()
    corpus = embedder.embed(documents.union_corpus(flat))
    documents.rejected_transaction_documents(flat).write.mode("overwrite").parquet(f"{store_path}_rejected")
    store = corpus.withColumn("indexed_at", F.current_timestamp())
    store.write.mode("overwrite").parquet(store_path)
    saved = vs.load_store(spark, store_path)
    json_export.write_json_documents(saved, export_path)
    return saved.select(*EMBEDDED_DOCUMENT.fieldNames())


def build_vector_index_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    base = work_location(spark, "vector_index")
    return build_vector_index(spark, flat_records(spark, tables_dir), f"{base}/store", f"{base}/export")


def ingest_knowledge_base(spark: SparkSession, kb_files: DataFrame, doc_vectors: DataFrame, store_path: str,
                          embedder: HashingEmbedder | None = None) -> DataFrame:
    """Chunk the latest version of every file, embed the chunks and merge them into the store.

    Every old chunk whose source is an ingested path is replaced; other rows
    keep their values.  The merged store is written to ``store_path`` (a new
    location) and read back.
    """
    embedder = embedder or HashingEmbedder(vs.DEFAULT_DIMENSION)
    old = retrieval.search_store(doc_vectors).select(*EMBEDDED_DOCUMENT.fieldNames())
    current = latest_versions(kb_files)
    chunks = chunk_documents(current)
    new = embedder.embed(
        chunks.select(
            "document_id",
            F.lit(CHUNK).alias("doc_type"),
            "text",
            F.create_map(F.lit("source"), F.col("source"), F.lit("chunk"), F.col("chunk_index").cast("string")).alias("metadata"),
        )
    )
    ingested = current.select(F.col("path").alias("_source"))
    replaced = old.withColumn("_source", F.when(F.col("doc_type") == CHUNK, F.col("metadata")["source"]))
    kept = replaced.join(ingested, replaced["_source"].eqNullSafe(ingested["_source"]), "left_anti").drop("_source")
    merged = kept.unionByName(new.select(*EMBEDDED_DOCUMENT.fieldNames()))
    merged.write.mode("overwrite").parquet(store_path)
    return spark.read.schema(EMBEDDED_DOCUMENT).parquet(store_path)


def ingest_knowledge_base_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest_knowledge_base(
        spark, read_table(spark, tables_dir, "kb_files"), read_table(spark, tables_dir, "doc_vectors"),
        work_location(spark, "kb_store"),
    )
