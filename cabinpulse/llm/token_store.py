"""Store token ids in raw binary shards, with a minimal perfect hash index for key lookups.

A store is a directory containing:

- ``shards/*.ids``: raw little-endian ids, 16-bit if the vocabulary allows and 32-bit otherwise.
  Concatenated in manifest order, they form one stream of all documents sorted by ``doc_id``.
- ``index/*.mph``: for one hash partition of the keys, a perfect hash followed by one
  ``INDEX_ENTRY_DTYPE`` record per slot. Keys are not stored; a 64-bit fingerprint checks membership.
- ``keys/``: a Parquet table of all keys, used for full scans.
- ``manifest.json``: the file names. It is written last, and each task attempt writes to a unique
  file name, so orphaned files from a lost executor are never read.

A key is a ``doc_id`` and an ``occurrence``, the row's zero-based index among rows with that id. The
directory must be on a file system accessible to both Spark and PyArrow.
"""

from __future__ import annotations

import hashlib
import json
import re
import uuid
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, monotonically_increasing_id, xxhash64

from cabinpulse.llm.batches import (
    as_bytes,
    list_array,
    sizes_to_offsets,
    pack_ids,
    make_worker_loader,
    slice_by_size,
    iter_text_slices,
)
from cabinpulse.llm.columns import text_or_empty
from cabinpulse.llm.perfect_hash import PerfectHash
from cabinpulse.llm.tokenizing import TextEncoder
from cabinpulse.llm.workspace import Workspace, qualify_uri, write_table
from cabinpulse.operators.joins import LookupTable
from cabinpulse.operators.ordering import with_window_totals
from cabinpulse.sources.scratch import new_scratch_path, task_count

KEYS_PER_INDEX_FILE = 1_000_000
INDEX_ENTRY_DTYPE = np.dtype(
    [("fingerprint", "<u8"), ("offset", "<i8"), ("shard", "<i4"), ("n_tokens", "<i4")]
)
_MANIFEST = "manifest.json"


def write_token_store(
    docs: DataFrame, tokenizer_file: str, end_id: int, folder: str | None = None
) -> TokenStore:
    """Tokenize each full ``text``, append ``end_id`` and write a store, by default to a new directory.

    Writes one shard per shuffle partition. Null or empty text is stored as just ``end_id``. Null ids
    sort first, and rows that share an id are all stored, ordered by text hash. Empty input produces
    an empty store, and other columns are ignored. An existing store is never overwritten.
    """
    spark = docs.sparkSession
    folder = str(folder or new_scratch_path(spark, "token-store")).rstrip("/")
    files = _StoreFiles(qualify_uri(spark, folder))
    files.prepare()
    tokenizer_json = Path(tokenizer_file).read_bytes()
    id_type = (
        "<u2" if max(TextEncoder(tokenizer_json).max_id, end_id) < 1 << 16 else "<u4"
    )
    get_encoder = make_worker_loader(spark, TextEncoder, tokenizer_json)

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId()
        tokens_written = 0
        name = f"shards/{shard:06d}-{uuid.uuid4().hex[:12]}.ids"
        with files.create(name) as file:
            for batch in batches:
                for rows, texts in iter_text_slices(batch["text"]):
                    ids = get_encoder().encode(texts)
                    sizes = ids.value_lengths().to_numpy()
                    stream = np.insert(
                        ids.flatten().to_numpy(), np.cumsum(sizes), end_id
                    )
                    file.write(stream.astype(id_type).tobytes())
                    columns = {
                        "doc_id": batch["doc_id"][rows],
                        "shard": np.full(len(texts), shard, np.int32),
                        "file": pa.repeat(name, len(texts)),
                        "offset": tokens_written + sizes_to_offsets(sizes + 1)[:-1],
                        "n_tokens": sizes + 1,
                    }
                    yield pa.record_batch(columns)
                    tokens_written += len(stream)

    texts = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    sort_keys = ["doc_id", xxhash64("text")]
    locations = (
        texts.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(
            write_shard,
            "doc_id long, shard int, file string, offset long, n_tokens int",
        )
        .withColumn("serial", monotonically_increasing_id())
    )
    with Workspace(spark, "token-catalog") as workspace:
        locations = workspace.store(locations)
        shard_stats = (
            locations.groupBy("shard", "file")
            .agg(F.sum("n_tokens"), count("*"))
            .collect()
        )
        catalog = workspace.store(_number_occurrences(locations))
        write_table(catalog.select("doc_id", "occurrence"), f"{folder}/keys")
        n_docs = sum(n_rows for *_, n_rows in shard_stats)
        n_partitions = max(task_count(spark), -(-n_docs // KEYS_PER_INDEX_FILE))
        manifest = {
            "id_type": id_type,
            "end_id": end_id,
            "n_index_parts": n_partitions,
            "index": _write_index(catalog, n_partitions, files),
            "shards": sorted(
                (shard, name, n_tokens) for shard, name, n_tokens, _ in shard_stats
            ),
        }
    with files.create(_MANIFEST) as file:
        file.write(json.dumps(manifest).encode())
    return TokenStore(folder, spark)


class TokenStore:
    """Token store reader supporting point lookups from any process and bulk reads through Spark."""

    def __init__(self, folder: str, spark: SparkSession | None = None):
        self.folder = str(folder).rstrip("/")
        self._reader = _StoreReader(
            _StoreFiles(qualify_uri(spark, self.folder) if spark else self.folder)
        )

    def get(self, doc_id: int | None, occurrence: int = 0) -> np.ndarray | None:
        """Return a document's token ids, or None. Takes two reads once its perfect hash is cached."""
        key = hashlib.md5(
            f"{'' if doc_id is None else doc_id}:{occurrence}".encode()
        ).digest()
        partition = int.from_bytes(key[:4], "big") % self._reader.n_parts
        _, entries = self._reader.locate(partition, _keys_to_uint64([key]))
        return self._reader.load(entries["shard"][0], entries) if len(entries) else None

    def read(self, spark: SparkSession, packed: bool = False) -> DataFrame:
        """Read every document in the store, with the same output schema as ``fetch``."""
        keys = spark.read.schema("doc_id long, occurrence long").parquet(
            f"{self.folder}/keys"
        )
        return self.fetch(keys, packed)

    def fetch(self, keys: DataFrame, packed: bool = False) -> DataFrame:
        """Look up each distinct ``doc_id`` and ``occurrence`` (0 if the column is missing).

        Returns ``doc_id``, ``occurrence``, ``start`` (the offset in the global token stream),
        ``n_tokens`` and ``token_ids``. With ``packed``, the ids are binary-encoded as little-endian
        unsigned 32-bit integers. Keys that are not in the store are omitted.
        """
        reader = self._reader

        def lookup_entries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for partition, rows in _group_sorted_batches(batches, "part"):
                found, entries = reader.locate(
                    partition, _keys_to_uint64(as_bytes(rows["key"]))
                )
                columns = {
                    name: rows[name].filter(found) for name in ("doc_id", "occurrence")
                }
                yield pa.record_batch(
                    columns
                    | {name: entries[name] for name in INDEX_ENTRY_DTYPE.names[1:]}
                )

        def load_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for shard, shard_rows in _group_sorted_batches(batches, "shard"):
                for rows in map(
                    shard_rows.__getitem__,
                    slice_by_size(shard_rows["n_tokens"].to_numpy()),
                ):
                    locations = {
                        name: rows[name].to_numpy() for name in ("offset", "n_tokens")
                    }
                    stream = reader.load(shard, locations).astype(np.int32)
                    ids = list_array(stream, sizes_to_offsets(locations["n_tokens"]))
                    columns = {
                        "doc_id": rows["doc_id"],
                        "occurrence": rows["occurrence"],
                        "start": reader.shard_starts[shard] + locations["offset"],
                        "n_tokens": locations["n_tokens"].astype(np.int64),
                        "token_ids": pack_ids(ids) if packed else ids,
                    }
                    yield pa.record_batch(columns)

        occurrence = col("occurrence") if "occurrence" in keys.columns else lit(0)
        lookup_keys = keys.select(col("doc_id").cast("long"), occurrence.cast("long"))
        key_schema = "doc_id long, occurrence long"
        ids_type = "binary" if packed else "array<int>"
        return (
            _with_hashed_key(
                lookup_keys.toDF("doc_id", "occurrence").distinct(), reader.n_parts
            )
            .repartition("part")
            .sortWithinPartitions("part")
            .mapInArrow(
                lookup_entries, f"{key_schema}, offset long, shard int, n_tokens int"
            )
            .repartition(task_count(keys.sparkSession), "shard")
            .sortWithinPartitions("shard", "offset")
            .mapInArrow(
                load_tokens,
                f"{key_schema}, start long, n_tokens long, token_ids {ids_type}",
            )
        )


class _StoreReader:
    """Reader for a store's index and shards. It is serialized with tasks and does not use Spark."""

    def __init__(self, files: _StoreFiles):
        self._files = files
        with files.open(_MANIFEST) as file:
            manifest = json.loads(file.read())
        self.n_parts = manifest["n_index_parts"]
        self._id_type = np.dtype(manifest["id_type"])
        self._index_files = dict(manifest["index"])
        self._shard_files = {shard: name for shard, name, _ in manifest["shards"]}
        starts = sizes_to_offsets(
            [n_tokens for *_, n_tokens in manifest["shards"]]
        ).tolist()
        self.shard_starts = dict(zip(self._shard_files, starts))
        self._hashes: dict[int, tuple[PerfectHash, int]] = {}

    def locate(self, partition: int, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Look up keys in one index partition and return a match mask and the matching entries."""
        if partition not in self._index_files:
            return np.zeros(len(keys), bool), np.empty(0, INDEX_ENTRY_DTYPE)
        with self._files.open(self._index_files[partition]) as file:
            if partition not in self._hashes:
                self._hashes[partition] = PerfectHash.read(file), file.tell()
            perfect_hash, table_start = self._hashes[partition]
            slots = perfect_hash.slots(keys)
            start = int(slots.min()) * INDEX_ENTRY_DTYPE.itemsize
            stop = int(slots.max() + 1) * INDEX_ENTRY_DTYPE.itemsize
            table = np.frombuffer(
                file.read_at(stop - start, table_start + start), INDEX_ENTRY_DTYPE
            )
        entries = table[slots - slots.min()]
        found = entries["fingerprint"] == keys[:, 1]
        return found, entries[found]

    def load(self, shard: int, locations) -> np.ndarray:
        """Read ``n_tokens`` ids at each ``offset``, coalescing adjacent documents into one read."""
        starts = locations["offset"]
        stops = locations["offset"] + locations["n_tokens"]
        has_gap = starts[1:] != stops[:-1]
        spans = np.stack(
            [starts[np.append(True, has_gap)], stops[np.append(has_gap, True)]], axis=1
        )
        with self._files.open(self._shard_files[shard]) as file:
            chunks = [
                file.read_at(stop - start, start)
                for start, stop in (spans * self._id_type.itemsize).tolist()
            ]
        return np.frombuffer(b"".join(chunks), self._id_type)


class _StoreFiles:
    """File system wrapper for accessing a store's files by relative path from any process."""

    def __init__(self, uri: str):
        self._system, self._root = FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))

    def prepare(self) -> None:
        if (
            self._system.get_file_info(f"{self._root}/{_MANIFEST}").type
            != FileType.NotFound
        ):
            raise FileExistsError(f"{self._root} already holds a token store")
        for name in ("shards", "index"):
            self._system.create_dir(f"{self._root}/{name}")

    def create(self, name: str) -> pa.NativeFile:
        return self._system.open_output_stream(f"{self._root}/{name}")

    def open(self, name: str) -> pa.NativeFile:
        return self._system.open_input_file(f"{self._root}/{name}")


def _number_occurrences(locations: DataFrame) -> DataFrame:
    """Number the rows of each id. They are adjacent in the stream, so need not be co-located."""
    shard_stats = locations.groupBy("shard").agg(
        count("*").alias("n"), F.min("serial").alias("first")
    )
    shard_offsets = with_window_totals(shard_stats, [], "shard", ["n"]).selectExpr(
        "shard", "n_before - first AS by"
    )
    rows = LookupTable(shard_offsets).join_to(locations, ["shard"])
    rows = rows.selectExpr("*", "serial + by AS place", "concat_ws('', doc_id) AS name")
    id_stats = rows.groupBy("name").agg(
        F.min("place").alias("first"), count("*").alias("n")
    )
    rows = LookupTable(id_stats.where("n > 1")).join_to(rows, ["name"], "left")
    return rows.selectExpr(
        "doc_id",
        "coalesce(place - first, 0) AS occurrence",
        *INDEX_ENTRY_DTYPE.names[1:],
    )


def _write_index(
    catalog: DataFrame, n_partitions: int, files: _StoreFiles
) -> list[tuple[int, str]]:
    def write_partition(rows: pa.Table) -> pa.Table:
        keys = _keys_to_uint64(as_bytes(rows["key"].combine_chunks()))
        perfect_hash = PerfectHash.build(keys)
        slots = perfect_hash.slots(keys)
        entries = np.empty(len(keys), INDEX_ENTRY_DTYPE)
        entries["fingerprint"][slots] = keys[:, 1]
        for field in INDEX_ENTRY_DTYPE.names[1:]:
            entries[field][slots] = rows[field].to_numpy()
        partition = rows["part"][0].as_py()
        name = f"index/{partition:06d}-{uuid.uuid4().hex[:12]}.mph"
        with files.create(name) as file:
            perfect_hash.write(file)
            file.write(entries.tobytes())
        return pa.table({"part": [partition], "file": [name]})

    partitions = (
        _with_hashed_key(catalog, n_partitions)
        .drop("doc_id", "occurrence")
        .groupBy("part")
    )
    return sorted(
        map(
            tuple,
            partitions.applyInArrow(
                write_partition, "part long, file string"
            ).collect(),
        )
    )


def _with_hashed_key(keys: DataFrame, n_partitions: int) -> DataFrame:
    """Add the 128-bit ``key`` and index partition ``part``. Must match ``TokenStore.get``."""
    hash_expr = "md5(concat(concat_ws('', doc_id), ':', concat_ws('', occurrence)))"
    partition_expr = f"bigint(conv(left({hash_expr}, 8), 16, 10)) % {n_partitions}"
    return keys.selectExpr(
        "*", f"unhex({hash_expr}) AS key", f"{partition_expr} AS part"
    )


def _keys_to_uint64(keys) -> np.ndarray:
    return np.frombuffer(b"".join(keys), "<u8").reshape(-1, 2)


def _group_sorted_batches(
    batches: Iterator[pa.RecordBatch], group_col: str
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Group each batch by an already sorted column, yielding ``(value, rows)`` pairs."""
    for batch in batches:
        values, sizes = np.unique(batch[group_col].to_numpy(), return_counts=True)
        for value, start, size in zip(values.tolist(), sizes_to_offsets(sizes), sizes):
            yield value, batch.slice(start, size)
