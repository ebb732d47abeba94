"""Language identification by compression.

For each language a raw-content zstandard dictionary is filled with text of
that language. A text is compressed with every dictionary, and the language
whose dictionary gives the fewest bytes is taken; where the two best are close
the choice is marked as not accepted.
"""

from __future__ import annotations

import math
import re

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkbooks.sources.tables import read_table

#: Labelled texts per language that fill a dictionary, and the bytes it holds at most.
DICTIONARY_TEXTS = 128
DICTIONARY_BYTES = 112_640

#: A text is compressed in blocks of this many characters, so that the dictionary counts throughout.
BLOCK_CHARS = 4096

#: The runner-up must need at least this share more bytes for the choice to be accepted.
MARGIN = 0.02

#: Compression effort; lower levels miss too many matches with the dictionary.
LEVEL = 9

UNKNOWN = "und"
NOT_LETTERS = re.compile(r"[\W\d_]+")


def letters_only(text: str | None) -> str:
    """Lower-cased words of letters, one space apart; empty if there is no letter."""
    words = NOT_LETTERS.sub(" ", text or "").strip().lower()
    return words if any(map(str.isalpha, words)) else ""  # signs such as a superscript two are no letters


def fit_dictionaries(docs: DataFrame, texts: int = DICTIONARY_TEXTS, size: int = DICTIONARY_BYTES) -> dict[str, bytes]:
    """Dictionary content per language from labelled rows (text, lang).

    Rows are dealt into ``texts`` groups per language by a hash of the text,
    and the first text of each group by another hash is taken: a bounded
    sample that one heavy language or source does not change. Rows with null
    text or language are not used.
    """
    deal = F.pmod(F.xxhash64("text", F.lit(1)), F.lit(texts))
    known = docs.where("text is not null and lang is not null")
    picked = known.groupBy("lang", deal.alias("deal")).agg(F.min_by("text", F.xxhash64("text", F.lit(2))).alias("text"))
    short = picked.select("lang", "deal", F.substring("text", 1, size).alias("text"))
    content: dict[str, str] = {}
    for lang, _, text in sorted(short.toLocalIterator()):
        own = content.get(lang, "")
        if len(own) < size:
            content[lang] = f"{own} {letters_only(text)}"
    return {lang: text.encode()[:size] for lang, text in content.items() if text.strip()}


class Identifier:
    """Compressors for each language; picklable, built afresh in each worker."""

    def __init__(self, dictionaries: dict[str, bytes]):
        self.dictionaries = dictionaries
        settings = zstandard.ZstdCompressionParameters.from_level(LEVEL, write_content_size=0, write_checksum=0, write_dict_id=0)
        self.compressors = {}
        for lang, content in sorted(dictionaries.items()):
            raw = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            raw.precompute_compress(compression_params=settings)
            self.compressors[lang] = zstandard.ZstdCompressor(dict_data=raw, compression_params=settings)

    def __reduce__(self):
        return Identifier, (self.dictionaries,)

    def identify(self, text: str | None, margin: float = MARGIN) -> tuple[str, float, bool]:
        """Language, score from 0 to 1, and whether the choice is accepted."""
        plain = letters_only(text)
        if not plain or not self.compressors:
            return UNKNOWN, 0.0, False
        blocks = [plain[i : i + BLOCK_CHARS].encode() for i in range(0, len(plain), BLOCK_CHARS)]
        sizes = sorted((sum(len(c.compress(b)) for b in blocks), lang) for lang, c in self.compressors.items())
        best, other = sizes[0][0], sizes[min(1, len(sizes) - 1)][0]
        lead = (other - best) / best
        return sizes[0][1], 1 / (1 + math.exp(-lead / margin)), lead >= margin or len(sizes) == 1


def identify_languages(docs: DataFrame, dictionaries: dict[str, bytes], margin: float = MARGIN) -> DataFrame:
    """Add ``language``: struct<lang, score, accepted> for each whole text.

    Texts that are null or have no letter are ``und`` with score 0. Ties go to
    the language first in order. A column already named ``language`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Identifier(dictionaries))

    @F.arrow_udf("struct<lang:string,score:double,accepted:boolean>")
    def language(texts: pa.Array) -> pa.Array:
        rows = [shared.value.identify(t.as_py(), margin) for t in texts]
        lang, score, accepted = zip(*rows) if rows else ((), (), ())
        return pa.StructArray.from_arrays([pa.array(lang, pa.string()), pa.array(score, pa.float64()), pa.array(accepted, pa.bool_())], names=["lang", "score", "accepted"])

    return docs.withColumn("language", language("text"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document under ``root``; a third of the ids is held out from learning."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    docs = read_table(spark, root, "documents").withColumn("held_out", F.coalesce(held_out, F.lit(False)))
    found = identify_languages(docs.select("doc_id", "held_out", "text"), fit_dictionaries(docs.where("not held_out")))
    return found.select("doc_id", "held_out", F.col("language.lang").alias("lang_pred"), "language.score", "language.accepted")
