"""Secrets in texts: candidates by pattern, false positives removed by a random forest.

Every unbroken run of 16 or more key-like characters is a candidate.  The forest sees its length,
its changes between kinds of characters, how much of it common words cover, the path it was found
under and the words before it.  It learns from findings that people have labelled.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.llm.words import PUNCTUATION
from contrail.session import new_work_dir

CANDIDATE = r"[A-Za-z0-9+/_\-]{16,}"
CONTEXT = 40
FEATURES = ["length", "changes", "digits", "letters_seen", "coverage", "test_path", "path_depth", "named", "assigned", "quoted"]
#: Findings of each label that the forest is fitted on, at most.
MOST_FINDINGS = 50_000


def common_words(docs: DataFrame, text_col: str = "text", most: int = 400) -> list[str]:
    """The most frequent words of three letters or more in all texts, in lower case; ties by name."""
    words = docs.select(F.explode(F.split(F.lower(text_col), " ")).alias("w")).groupBy("w").count()
    plain = words.select(F.btrim("w", F.lit(PUNCTUATION)).alias("w"), "count").where(F.col("w").rlike("^[a-z]{3,12}$"))
    rows = plain.groupBy("w").agg(F.sum("count").alias("n")).orderBy(F.desc("n"), "w").limit(most).collect()
    return [row["w"] for row in rows]


def find_candidates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", path_col: str = "source") -> DataFrame:
    """One row per place of a candidate: `id_col`, path, start (from 1), candidate, before and after.

    `before` and `after` are up to 40 characters around the place.  Texts without candidates, null
    and empty ones give no row.
    """
    # Candidates and the pieces of text between them take turns, so their running length gives the places.
    runs = F.zip_with(F.regexp_extract_all(text_col, F.lit(CANDIDATE), F.lit(0)), F.split(text_col, CANDIDATE),
                      lambda run, gap: F.struct(run.alias("candidate"), F.length(gap).alias("gap")))
    none = F.struct(F.lit(1).alias("at"), F.array().cast("array<struct<start:int,candidate:string>>").alias("places"))

    def add(done: Column, run: Column) -> Column:
        start = done["at"] + run["gap"]
        place = F.struct(start.alias("start"), run["candidate"].alias("candidate"))
        return F.struct((start + F.length(run["candidate"])).alias("at"), F.concat(done["places"], F.array(place)).alias("places"))

    places = F.filter(F.aggregate(runs, none, add, lambda done: done["places"]), lambda place: place["candidate"].isNotNull())
    found = docs.select(F.col(id_col), F.coalesce(path_col, F.lit("")).alias("path"), F.col(text_col).alias("text"), F.inline(places))
    return found.select(
        id_col, "path", "start", "candidate",
        F.substring("text", F.greatest(F.col("start") - CONTEXT, F.lit(1)), F.least(F.col("start") - 1, F.lit(CONTEXT))).alias("before"),
        F.substring("text", F.col("start") + F.length("candidate"), F.lit(CONTEXT)).alias("after"))


def _features(found: DataFrame, dictionary: list[str]) -> DataFrame:
    c, n = F.col("candidate"), F.length("candidate")
    share = lambda count: count / n
    changes = F.regexp_count(c, F.lit(r"[a-z](?=[^a-z])|[A-Z](?=[^A-Z])|[0-9](?=[^0-9])|[^A-Za-z0-9](?=[A-Za-z0-9])"))
    words = "|".join(sorted(dictionary, key=lambda w: (-len(w), w))) or "$^"
    flag: dict[str, Column] = {
        "test_path": F.lower("path").rlike("test|example|sample|mock|fixture|lock"),
        "named": F.lower("before").rlike(r"(token|secret|passw|key|auth|credential|bearer)\W*$"),
        "assigned": F.col("before").rlike(r"[=:]\s*[\"']?$"),
        "quoted": F.col("before").rlike("[\"']$") & F.col("after").rlike("^[\"']"),
    }
    return found.withColumns({
        "length": n.cast("double"), "changes": share(changes), "digits": share(F.regexp_count(c, F.lit("[0-9]"))),
        "letters_seen": share(F.size(F.array_distinct(F.split(c, "")))),
        "coverage": 1 - share(F.length(F.regexp_replace(F.lower(c), words, ""))),
        "path_depth": F.regexp_count("path", F.lit("/")).cast("double"),
    } | {name: on.cast("double") for name, on in flag.items()})


def train_forest(findings: DataFrame, dictionary: list[str], trees: int = 20, seed: int = 1) -> RandomForestClassificationModel | None:
    """Fit the forest on labelled findings: the columns of `find_candidates` and `label` (1 for a secret).

    Findings with a null in a used column are left out; of more than 50,000 with one label the first by hash are used.
    Without findings there is no forest.
    """
    used = findings.select("path", "candidate", "before", "after", F.col("label").cast("double").alias("label")).dropna()
    order = [F.xxhash64("candidate", "before"), "candidate", "before", "after", "path"]
    secret, harmless = (used.where(F.col("label") == label).orderBy(*order).limit(MOST_FINDINGS) for label in (1, 0))
    # Fitting reads its rows several times, so they are stored instead of being found anew.
    path = f"{new_work_dir(findings.sparkSession, 'findings')}/sample"
    secret.unionByName(harmless).write.parquet(path)
    sample = findings.sparkSession.read.parquet(path)
    if sample.isEmpty():
        return None
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(_features(sample, dictionary))
    return RandomForestClassifier(numTrees=trees, maxDepth=6, seed=seed).fit(rows.select("features", "label"))


def scan_secrets(docs: DataFrame, findings: DataFrame, dictionary: list[str] | None = None, id_col: str = "doc_id",
                 text_col: str = "text", path_col: str = "source") -> DataFrame:
    """Candidates that the forest takes for secrets: `id_col`, start (from 1), length, score (from 0.5 to 1).

    Every place of a secret is judged by its own context and reported; repeated rows repeat it.
    Null and empty texts have none, and without labelled findings nothing is reported.  `dictionary` defaults to the common words of `docs`.
    """
    words = common_words(docs, text_col) if dictionary is None else dictionary
    model = train_forest(findings, words)
    found = find_candidates(docs, id_col, text_col, path_col)
    if model is None:
        return found.select(id_col, "start", F.length("candidate").alias("length"), F.lit(0.0).alias("score")).where("false")
    rows = _features(found, words)
    scored = model.transform(VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows))
    return scored.select(
        id_col, "start", F.col("length").cast("int").alias("length"), F.get(vector_to_array("probability"), F.lit(1)).alias("score"),
    ).where("score >= 0.5")
