"""Comments without contact details or names, for publication."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from occuspark.functions.text import WHITE_SPACE, plain_name
from occuspark.operators.joins import bounded_broadcast
from occuspark.session import new_work_dir
from occuspark.sources.tables import SourceTables

WORD = regex.compile(r"[\p{L}\p{M}]+")
NAME_GAP = regex.compile(f"[{WHITE_SPACE}'’-]+")
MAIL = regex.compile(f"(?<![^{WHITE_SPACE}])[^{WHITE_SPACE}][^{WHITE_SPACE}@]*+@[^{WHITE_SPACE}]+")
PHONE = regex.compile(r"(?<![0-9])0[0-9]([ .-]?)[0-9]{2}(?:\1[0-9]{2}){3}(?![0-9])")
MASK = "***"


@lru_cache(100_000)
def plain_word(word: str) -> str:
    return plain_name(word)


@F.pandas_udf(T.StringType())
def plain_words(names: pd.Series) -> pd.Series:
    """The words of a name in upper case without accents, one space apart; NULL without a word."""
    return names.map(lambda name: " ".join(map(plain_word, WORD.findall(name))) or None, na_action="ignore")


def phrases(text: str, lengths: list[int]) -> Iterator[tuple[str, int, int]]:
    """Every run of so many words with only name gaps between, with its first and last position."""
    words = [(plain_word(word.group()), *word.span()) for word in WORD.finditer(text)]
    joined = [bool(NAME_GAP.fullmatch(text, a[2], b[1])) for a, b in zip(words, words[1:])]
    run = 0  # words from here on that only name gaps part
    for i in reversed(range(len(words))):
        run = run + 1 if i < len(joined) and joined[i] else 1
        for n in lengths:
            if n <= run:
                yield " ".join(word for word, _, _ in words[i:i + n]), words[i][1], words[i + n - 1][2]


def hide(text: str, spans: list[tuple[int, int]]) -> tuple[str, int]:
    """The text with mail addresses, phone numbers and the given spans masked, and the number of masks."""
    spans = sorted(spans + [find.span() for find in MAIL.finditer(text)]
                   + [find.span() for find in PHONE.finditer(text, overlapped=True)])
    kept, end, masks = [], 0, 0
    for start, stop in spans:
        if start > end or not masks:
            kept += [text[end:start], MASK]
            masks += 1
        end = max(end, stop)
    return "".join(kept) + text[end:], masks


@F.pandas_udf(T.StructType().add("commentaire", T.StringType()).add("n_hidden", T.LongType()))
def hidden(texts: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.DataFrame:
    rows = [(None, 0) if text is None else hide(text, [] if a is None else list(zip(a, b)))
            for text, a, b in zip(texts, starts, ends)]
    return pd.DataFrame(rows, columns=["commentaire", "n_hidden"])


def known_names(people: DataFrame) -> DataFrame:
    """Distinct names as ``phrase``, given name first and surname first; people lacking either are left out."""
    words = people.select(plain_words("prenom").alias("given"), plain_words("nom").alias("family")) \
        .filter("given IS NOT NULL AND family IS NOT NULL")
    return words.select(F.explode(F.array(F.concat_ws(" ", "given", "family"), F.concat_ws(" ", "family", "given"))).alias("phrase")).distinct()


def hide_people(comments: DataFrame, names: DataFrame, max_names: int) -> DataFrame:
    """(id_obs, commentaire, n_hidden) of comments (id_obs, remarque_obs); ``max_names`` bounds the rows of ``names``.

    Names are found by joining the comments' word sequences with them, so
    neither side has to fit into one task.
    """
    lengths = [row.n for row in names.select(F.size(F.split("phrase", " ")).alias("n")).distinct().collect()]

    def spell(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(key, *phrase) for key, text in zip(batch["id_obs"], batch["remarque_obs"]) for phrase in phrases(text, lengths)]
            yield pd.DataFrame(rows, columns=["id_obs", "phrase", "first", "last"])
    spelled = comments.filter("remarque_obs IS NOT NULL").mapInPandas(spell, "id_obs bigint, phrase string, first int, last int")
    found = spelled.join(bounded_broadcast(names, rows=max_names), "phrase", "left_semi") \
        .groupBy("id_obs").agg(F.collect_list(F.struct("first", "last")).alias("found"))
    return comments.join(found, "id_obs", "left") \
        .select("id_obs", hidden("remarque_obs", F.col("found.first"), F.col("found.last")).alias("clean")).select("id_obs", "clean.*")


def scrub_comments(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Write every record's comment to ``folder`` (a new one by default), with mail addresses, phone numbers and known people hidden."""
    tables = SourceTables(spark, sf_dir)
    folder = folder or new_work_dir(spark, "comments")
    names = known_names(tables.people.select("prenom", "nom").unionByName(tables.registry.select("prenom", "nom")))
    clean = hide_people(tables.observations.select("id_obs", "remarque_obs"), names,
                        2 * (tables.rows("observers") + tables.rows("person_registry")))
    clean.write.parquet(f"{folder}/comments")
    return spark.read.parquet(f"{folder}/comments")
