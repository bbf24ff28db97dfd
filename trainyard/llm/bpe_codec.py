"""Byte-level BPE encoding and decoding with a segment tree over pair ranks.

A pre-token starts as one symbol per byte. The leaves of a segment tree hold the
merge rank of each adjacent pair, and every inner node the lower of its two
children, so the root names the lowest rank and the way down to its leftmost pair. A
merge changes three leaves at most, each in logarithmic time, until no pair merges.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trainyard.llm.byte_level import SpecialTokens, is_plain_byte_level, pretokens, read_config
from trainyard.sources.tables import read_table

NO_MERGE = 1 << 60
# Words remembered by a worker; the table is emptied when it is full, so memory stays bounded.
REMEMBERED_WORDS = 400_000
TEXTS_TOGETHER = 500


def byte_letters() -> dict[int, str]:
    """The printable letter that byte-level vocabularies write for each byte.

    Printable Latin-1 bytes stand for themselves; the rest take letters from 256 on.
    """
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


def merge_pairs(symbols: list[int], ranks: dict[tuple[int, int], tuple[int, int]]) -> list[int]:
    """Merge adjacent symbols by lowest rank, leftmost first, until no pair has a rank.

    ``ranks`` maps a pair of symbols to its rank and the merged symbol.
    """
    pairs = len(symbols) - 1
    if pairs < 1:
        return symbols
    leaves = 1 << (pairs - 1).bit_length()
    none = (NO_MERGE, 0)
    tree = [NO_MERGE] * leaves
    tree += [ranks.get(pair, none)[0] for pair in zip(symbols, symbols[1:], strict=False)]
    tree += [NO_MERGE] * (leaves - pairs)
    for node in range(leaves - 1, 0, -1):
        a, b = tree[2 * node], tree[2 * node + 1]
        tree[node] = a if a < b else b

    def put(pair: int, rank: int) -> None:
        node = leaves + pair
        tree[node] = rank
        while node > 1:
            beside = tree[node ^ 1]
            if beside < rank:
                rank = beside
            node >>= 1
            if tree[node] == rank:
                break
            tree[node] = rank

    symbols = list(symbols)
    after = list(range(1, pairs + 2))  # the next living symbol; pairs + 1 is the end
    before = list(range(-1, pairs))
    while tree[1] != NO_MERGE:
        node, low = 1, tree[1]
        while node < leaves:
            node = 2 * node if tree[2 * node] == low else 2 * node + 1
        left = node - leaves
        right = after[left]
        symbols[left] = ranks[symbols[left], symbols[right]][1]
        symbols[right] = -1
        end = after[left] = after[right]
        if right < pairs:
            put(right, NO_MERGE)
        if end <= pairs:
            before[end] = left
            put(left, ranks.get((symbols[left], symbols[end]), none)[0])
        else:
            put(left, NO_MERGE)
        if before[left] >= 0:
            put(before[left], ranks.get((symbols[before[left]], symbols[left]), none)[0])
    return [s for s in symbols if s >= 0]


class BpeCodec(dict):
    """Encodes to and decodes from token ids; as a dict, the ids of known pre-tokens.

    The ids of a pre-token are kept as text, ``"12,345"``, the form that documents join.
    """

    def __init__(self, raw: bytes):
        super().__init__()
        config = read_config(raw)
        if not is_plain_byte_level(config):
            raise ValueError("only byte-level BPE files without normalizer are supported")
        vocab, letters = config["model"]["vocab"], byte_letters()
        self._byte_ids = [vocab[letters[b]] for b in range(256)]
        self._ranks = {}
        for rank, pair in enumerate(config["model"]["merges"]):
            a, b = pair.split(" ") if isinstance(pair, str) else pair
            self._ranks[vocab[a], vocab[b]] = (rank, vocab[a + b])
        byte_of = {letter: b for b, letter in letters.items()}
        self._bytes = {str(i): bytes(byte_of[c] for c in token) for token, i in vocab.items()
                       if all(c in byte_of for c in token)}
        self._special = SpecialTokens(config)
        self._bytes |= {str(i): s.encode() for s, i in self._special.ids.items()}

    def __missing__(self, word: str) -> str:
        symbols = [self._byte_ids[b] for b in word.encode()]
        ids = ",".join(map(str, merge_pairs(symbols, self._ranks)))
        if len(word) <= 64:
            self[word] = ids
        return ids

    def encode(self, text: str | None) -> str:
        """Decimal token ids joined by commas; strings of special tokens become their ids."""
        if not text:
            return ""
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        parts = (str(self._special.ids[part]) if i % 2
                 else ",".join(map(self.__getitem__, pretokens(part)))
                 for i, part in enumerate(self._special.parts(text)))
        return ",".join(filter(None, parts))

    def decode(self, ids: str) -> str:
        """The text of ``encode``'s result, special strings included."""
        if not ids:
            return ""
        return b"".join(map(self._bytes.__getitem__, ids.split(","))).decode(errors="replace")


_CODECS: dict[str, BpeCodec] = {}


def _codec(key: str, raw: bytes) -> BpeCodec:
    """One codec per worker and tokenizer, so that later tasks find its words known."""
    if key not in _CODECS:
        _CODECS.clear()
        _CODECS[key] = BpeCodec(raw)
    return _CODECS[key]


def encode_texts(docs: DataFrame, tokenizer_path: str, id_column: str = "doc_id",
                 text_column: str = "text", with_ids: bool = True) -> DataFrame:
    """Encode every whole text, decode it again and describe both.

    Returns per row: id, ``n_tokens``, ``ids_sha256`` (of the decimal ids joined by commas),
    ``decoded_sha256`` (of the decoded text in UTF-8) and, unless ``with_ids`` is false,
    ``token_ids``. A null text counts as empty: no tokens, digests of the empty string.
    Repeated rows and null ids are kept; an empty table gives an empty result; other columns
    are ignored.
    """
    with open(tokenizer_path, "rb") as fh:
        raw = fh.read()
    shipped = docs.sparkSession.sparkContext.broadcast(raw)
    version = hashlib.sha256(raw).hexdigest()
    id_type = docs.schema[id_column].dataType.simpleString()
    schema = (f"`{id_column}` {id_type}, n_tokens long, ids_sha256 string, decoded_sha256 string"
              + (", token_ids array<int>" if with_ids else ""))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(version, shipped.value)
        # Some texts at a time, as their ids take several times the memory of the texts.
        for batch in (b.slice(at, TEXTS_TOGETHER) for b in batches for at in range(0, b.num_rows, TEXTS_TOGETHER)):
            counts, digests, decoded, tokens = [], [], [], []
            for text in batch.column(1):
                ids = codec.encode(text.as_py())
                counts.append(ids.count(",") + 1 if ids else 0)
                digests.append(hashlib.sha256(ids.encode()).hexdigest())
                decoded.append(hashlib.sha256(codec.decode(ids).encode()).hexdigest())
                if with_ids:
                    tokens.append(np.fromstring(ids, np.int32, sep=",") if ids else np.empty(0, np.int32))
            columns = [batch.column(0), pa.array(counts, pa.int64()),
                       pa.array(digests, pa.string()), pa.array(decoded, pa.string())]
            names = [id_column, "n_tokens", "ids_sha256", "decoded_sha256"]
            if with_ids:
                columns.append(pa.array(tokens, pa.list_(pa.int32())))
                names.append("token_ids")
            yield pa.RecordBatch.from_arrays(columns, names)

    return docs.select(F.col(id_column), F.col(text_column)).mapInArrow(run, schema)


def tokenizer_file(tokenizer_dir: str | None = None) -> str:
    """The byte-level BPE file in ``tokenizer_dir``, by default in ``TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def document_token_digests(spark: SparkSession, tables_dir: str,
                           tokenizer_dir: str | None = None) -> DataFrame:
    """Token count, id digest and round-trip digest of every document."""
    return encode_texts(read_table(spark, tables_dir, "documents"), tokenizer_file(tokenizer_dir),
                        with_ids=False)
