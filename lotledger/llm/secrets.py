"""Secret scan with a learned filter for false positives.

Patterns find candidates: long runs of the characters that keys and tokens are
made of, and whatever is assigned to a word such as "password", up to the next white
space. Most candidates are harmless, such as file names, commit hashes or card
numbers. A random forest tells them apart by the candidate's length, its changes
between kinds of characters, how much of it dictionary words cover, signs of a
path, and the words beside it. It is trained on labelled findings.

Everything runs as DataFrame functions inside the JVM.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotledger.llm.tables import settled

CANDIDATE = r"[A-Za-z0-9+/_-]{16,}={0,2}"
#: The start of a candidate, which is enough to tell whether a text or word has any.
_LOOK = r"[A-Za-z0-9+/_-]{16}"
_WORD = r"\S+"
#: Words that stand beside credentials, and words that stand beside harmless identifiers.
_CREDENTIAL = r"(?i)(passw|passphrase|secret|token|api.?key|access.?key|auth|bearer|credential|private|client.?key)"
_IDENTIFIER = r"(?i)(commit|sha-?\d|md5|digest|checksum|revision|etag|uuid|guid|session|order|invoice|card|phone|file|build|version)"
#: The end of a text in which a value is assigned to such a word; the third group is the value.
_ASSIGNED = _CREDENTIAL + r"""[\w"'`\]-]*\s*(?>:=|=>|[:=])\s*(["'`]?)(\S+?)\2[,;]*$"""
#: The start of such an assignment anywhere in a text.
_ASSIGNS = _CREDENTIAL + r"""[\w"'`\]-]*\s*[:=]"""
FEATURES = ("length", "digits", "capitals", "marks", "hexadecimal", "changes", "vowel_steps", "distinct", "coverage", "path", "credential", "identifier", "assigned", "quoted")
#: Labelled findings that the forest is trained on at most, chosen by hash.
TRAINING_ROWS = 20_000


def frequent_words(docs: DataFrame, text_col: str = "text", least: int = 5) -> DataFrame:
    """The dictionary: ``word``s of 3 to 20 letters from a to z that at least ``least`` documents use."""
    words = F.array_distinct(F.split(F.lower(text_col), "[^a-z]+"))
    found = docs.select(F.explode(words).alias("word")).filter("length(word) between 3 and 20")
    return found.groupBy("word").agg(F.count("*").alias("n")).filter(F.col("n") >= least).select("word")


def candidates(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Every candidate: ``id``, ``word`` (its word's place in the text), ``part``, ``secret``, and what stands around it."""
    found = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).filter(F.col("text").rlike(_LOOK) | F.col("text").rlike(_ASSIGNS))
    words = found.select("id", F.regexp_extract_all("text", F.lit(_WORD), 0).alias("words"))
    line = lambda i: F.concat_ws(" ", F.when(i > 1, F.get("words", i - 2)), F.when(i > 0, F.get("words", i - 1)), F.get("words", i))
    hits = F.filter(F.sequence(F.lit(0), F.size("words") - 1), lambda i: F.get("words", i).rlike(_LOOK) | line(i).rlike(_ASSIGNED))
    around = lambda i: F.struct(
        i.alias("word"),
        F.get("words", i).alias("own"),
        F.concat_ws(" ", F.when(i > 1, F.get("words", i - 2)), F.when(i > 0, F.get("words", i - 1))).alias("before"),
        F.coalesce(F.get("words", i + 1), F.lit("")).alias("after"),
    )
    rows = words.select("id", F.explode(F.transform(hits, around)).alias("hit")).select("id", "hit.*")
    value = F.regexp_extract(F.concat_ws(" ", F.when(F.col("before") != "", F.col("before")), "own"), _ASSIGNED, 3)
    rows = rows.withColumn("value", F.when(F.col("own").contains(value), value).otherwise(""))
    runs = F.regexp_extract_all("own", F.lit(CANDIDATE), 0)
    others = F.filter(runs, lambda run: F.col("value").contains("&") | ~F.col("value").contains(run))  # a URL's query has several values
    found = F.when((F.col("value") == "") | F.array_contains(runs, F.col("value")), runs).otherwise(F.concat(others, F.array("value")))
    return rows.select("id", "word", "own", "before", "after", F.posexplode(found).alias("part", "secret"))


def _share(secret: Column, pattern: str) -> Column:
    return F.regexp_count(secret, F.lit(pattern)) / F.length(secret)


def described(found: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Add the ``FEATURES`` to candidates. ``dictionary`` has one column, ``word``, without repeats."""
    found = settled(found)  # a small part of the texts, read twice below
    pieces = found.select("id", "word", "part", F.explode(F.regexp_extract_all(F.lower("secret"), F.lit("[a-z]{3,20}"), 0)).alias("piece"))
    known = pieces.join(dictionary.select(F.col("word").alias("piece")), "piece").groupBy("id", "word", "part").agg(F.sum(F.length("piece")).alias("covered"))
    secret = F.col("secret")
    flag = lambda condition: condition.cast("double")
    near = F.concat_ws(" ", "before", F.expr("substring_index(own, secret, 1)"))
    changes = r"(?<=[a-z])(?=[^a-z])|(?<=[A-Z])(?=[^A-Z])|(?<=[0-9])(?=[^0-9])"
    return found.join(known, ["id", "word", "part"], "left").withColumns(
        {
            "length": F.length(secret).cast("double"),
            "digits": _share(secret, "[0-9]"),
            "capitals": _share(secret, "[A-Z]"),
            "marks": _share(secret, "[^A-Za-z0-9]"),
            "hexadecimal": flag(secret.rlike("^[0-9a-f]+$")),
            "changes": _share(secret, changes),
            "vowel_steps": _share(secret, "(?i)[bcdfghjklmnpqrstvwxyz](?=[aeiou])"),
            "distinct": F.size(F.array_distinct(F.split(secret, ""))) / F.length(secret),
            "coverage": F.coalesce("covered", F.lit(0)) / F.length(secret),
            "path": flag(F.col("own").rlike(r"://|^[./~]|/.*/|\\|\.[a-z]{2,5}\W*$|@")),
            "credential": flag(near.rlike(_CREDENTIAL)),
            "identifier": flag(F.concat_ws(" ", near, "after").rlike(_IDENTIFIER)),
            "assigned": flag(near.rlike(r"[=:>]\W*$")),
            "quoted": flag(F.col("own").rlike("[\"'`]")),
        }
    )


def _vectors(rows: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(rows)


def train_filter(findings: DataFrame, dictionary: DataFrame, rows: int = TRAINING_ROWS) -> RandomForestClassificationModel:
    """Fit the forest on ``findings``: ``finding_id``, ``text``, ``secret`` (as found in the text) and ``is_secret``.

    At most ``rows`` findings are used. Findings that are not candidates, or lack a label, are ignored.
    """
    sample = findings.dropna(subset=["text", "secret", "is_secret"]).orderBy(F.xxhash64("finding_id"), "finding_id").limit(rows)
    labels = sample.select(F.col("finding_id").alias("id"), "secret", F.col("is_secret").cast("double").alias("label")).distinct()
    training = described(candidates(sample, "finding_id", "text"), dictionary).join(labels, ["id", "secret"])
    return RandomForestClassifier(numTrees=40, maxDepth=8, seed=7).fit(_vectors(training))


def secret_scan(docs: DataFrame, findings: DataFrame, least_score: float = 0.5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find the secrets in ``docs``, with false positives removed by a forest trained on ``findings``.

    Returns a row per secret: the id, ``word`` (the place of its word in the text, from 0), ``part`` (its place among
    the candidates in that word), ``masked`` (the first four characters), ``secret_sha256`` and ``score``, the
    forest's probability, at least ``least_score``. Null and empty texts have none. Repeated secrets are reported at
    every place. Other columns are ignored. Ids must be unique.
    """
    dictionary = settled(frequent_words(docs, text_col))
    model = train_filter(findings, dictionary)
    scored = model.transform(_vectors(described(candidates(docs, id_col, text_col), dictionary)))
    return (
        scored.withColumn("score", vector_to_array("probability")[1])
        .filter(F.col("score") >= least_score)
        .select(F.col("id").alias(id_col), "word", "part", F.concat(F.substring("secret", 1, 4), F.lit("...")).alias("masked"), F.sha2("secret", 256).alias("secret_sha256"), "score")
    )
