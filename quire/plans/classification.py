"""Profession classification jobs: labelled bags to a naive Bayes model and its accuracy.

The chain: primary labels of listed people, labelled forward-index bags, pruning of rare
terms, a capped systematic train/test split with a frozen vocabulary, multinomial naive
Bayes training, sparse scoring of held-out rows and top-k accuracy. Every step is a
distributed job; the model stays in tables on the executors.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.functions.text import strip_controls
from quire.operators import bayes as nb
from quire.operators import features as ft
from quire.operators import index as ix
from quire.operators.ranking import top_k_per_group
from quire.plans import indexing as pi
from quire.session import materialise, run_dir, table
from quire.sinks.text import write_lines

log = logging.getLogger(__name__)

DOC = ["dump_file", "byte_offset"]
ROW_ORDER = ["label", "dump_file", "byte_offset"]


# -- building blocks --------------------------------------------------------------------


def primary_professions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each listed person's main profession: first label of their last label line."""
    rows = ft.parse_label_lines(table(spark, tables_dir, "professions"))
    return ft.primary_labels(rows, pi.title_values(table(spark, tables_dir, "people_titles")))


def label_file_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profession lines ``name : a,b,c`` parsed into a name and its label list."""
    return ft.parse_label_lines(table(spark, tables_dir, "professions"))


def labelled_bags(bags: DataFrame, labels: DataFrame) -> DataFrame:
    """Attach each labelled person's profession to their forward-index bags.

    Bags are keyed as their index line reads back in bracket mode (title stripped of
    U+0000-U+0020; empty bags have no entry and drop out). Bags of one label are not
    merged and namesake pages stay separate rows.
    """
    line = ix.format_index_line(F.col("title"), F.col("terms"))
    keyed = bags.where(F.instr(line, "<") > 0).select(
        strip_controls(F.substring_index(line, "<", 1)).alias("key"), *DOC, "terms"
    )
    joined = keyed.join(labels, keyed["key"] == labels["name"], "inner")
    return joined.select("label", F.col("key").alias("title"), *DOC, "terms")


def profession_bag_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled bags of listed people (nothing written)."""
    bags = pi.selected_bags(spark, tables_dir)
    return labelled_bags(bags, primary_professions(spark, tables_dir))


def labelled_lines(rows: DataFrame) -> DataFrame:
    """Labelled index lines ``label<TAB><term,count>,...`` in label order."""
    return rows.select(*ROW_ORDER, ix.format_index_line(F.col("label"), F.col("terms")).alias("value"))


def _write_labelled(rows: DataFrame, path: str) -> None:
    write_lines(labelled_lines(rows).orderBy(*ROW_ORDER), "value", path)


@dataclass
class SplitResult:
    """Rows after the cap and split (``dump_file, byte_offset, i, split, label, terms``),
    their long-form entries and the frozen training vocabulary."""

    rows: DataFrame
    entries: DataFrame
    vocabulary: DataFrame

    def train_rows(self) -> DataFrame:
        return self.rows.where(F.col("split") == "train")

    def test_rows(self) -> DataFrame:
        return self.rows.where(F.col("split") == "test")

    def entries_of(self, split: str) -> DataFrame:
        return self.entries.where(F.col("split") == split)


def split_pruned(pruned: DataFrame, cap: int | None = 600_000, ratio: int = 9) -> SplitResult:
    """Cap, split, lower-case labels, drop empty labels or bags, freeze the vocabulary."""
    numbered = ft.capped_split(pruned, ROW_ORDER, cap, ratio)
    rows = numbered.select(*DOC, "i", "split", F.lower("label").alias("label"), "terms").where(
        (F.col("label") != "") & (F.size("terms") > 0)
    )
    entries = rows.select(*DOC, "i", "split", "label", F.posexplode("terms").alias("pos", "entry")).select(
        *DOC, "i", "split", "label", "pos", F.col("entry.term").alias("term"), F.col("entry.count").alias("count")
    )
    vocabulary = ft.first_appearance_vocabulary(entries.where(F.col("split") == "train"))
    return SplitResult(rows=rows, entries=entries, vocabulary=vocabulary)


def _split(spark: SparkSession, tables_dir: str, threshold: int = 200, cap: int | None = 600_000, ratio: int = 9) -> SplitResult:
    pruned = ix.prune_rare_terms(profession_bag_rows(spark, tables_dir), DOC, threshold)
    return split_pruned(pruned, cap, ratio)


def vectors(split: SplitResult) -> DataFrame:
    """Sparse count vectors of every remaining row."""
    rows = split.rows.select(*DOC, "split", "label")
    return ft.sparse_vectors(rows, split.entries.select(*DOC, "term", "count"), split.vocabulary, DOC)


def train_model(split: SplitResult, alpha: float = 1.0) -> nb.NaiveBayesModel:
    train_entries = split.entries_of("train").select("label", "term", "count")
    return nb.train(train_entries, split.train_rows().select("label"), split.vocabulary, alpha)


def score_tests(model: nb.NaiveBayesModel, split: SplitResult) -> DataFrame:
    entries = split.entries_of("test").select(*DOC, "term", "count")
    return nb.score(model, entries, split.test_rows().select(*DOC), DOC)


def _model(spark: SparkSession, tables_dir: str, split: SplitResult) -> nb.NaiveBayesModel:
    """Train, save to the shared folder and load back, so scoring reads stored tables.

    The numbers of labels and features are logged and stored with the model.
    """
    path = run_dir(spark, "naive_bayes_model")
    train_model(split).save(path)
    model = nb.NaiveBayesModel.load(spark, path)
    model.dimensions().write.parquet(f"{path}/dimensions")
    size = spark.read.parquet(f"{path}/dimensions").first()
    log.info("model at %s: %d labels, %d features", path, size["num_labels"], size["num_features"])
    return model


# -- queries ---------------------------------------------------------------------------


def profession_bags(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Labelled forward-index bags; also written as the labelled index ordered by label."""
    rows = materialise(profession_bag_rows(spark, tables_dir))
    _write_labelled(rows, out_dir or run_dir(spark, "profession_bags"))
    return rows.orderBy(*ROW_ORDER)


def label_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled bags per profession before pruning, capping and splitting."""
    return profession_bag_rows(spark, tables_dir).groupBy("label").agg(F.count("*").alias("docs"))


def profession_term_prune(spark: SparkSession, tables_dir: str, threshold: int = 200, out_dir: str | None = None) -> DataFrame:
    """Labelled bags keeping only terms in more than ``threshold`` bags; written as lines."""
    pruned = ix.prune_rare_terms(profession_bag_rows(spark, tables_dir), DOC, threshold)
    out = materialise(pruned.select("label", "title", *DOC, "terms"))
    _write_labelled(out, out_dir or run_dir(spark, "profession_term_prune"))
    return out.orderBy(*ROW_ORDER)


def profession_vector_split(
    spark: SparkSession, tables_dir: str, cap: int | None = 600_000, ratio: int = 9, out_dir: str | None = None
) -> DataFrame:
    """Capped systematic split of the pruned rows with sparse count vectors.

    Training vectors, test rows and the vocabulary are stored apart, replacing earlier
    output.
    """
    split = _split(spark, tables_dir, cap=cap, ratio=ratio)
    vec = materialise(vectors(split).select(*DOC, "split", "label", "indices", "values", "size"))
    base = out_dir or run_dir(spark, "profession_vector_split")
    vec.where(F.col("split") == "train").drop("split").write.mode("overwrite").parquet(f"{base}/train")
    vec.where(F.col("split") == "test").drop("split").write.mode("overwrite").parquet(f"{base}/test")
    split.vocabulary.write.mode("overwrite").parquet(f"{base}/vocabulary")
    return vec


def split_label_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train and test rows per lower-cased profession after the capped split."""
    rows = _split(spark, tables_dir).rows
    return rows.groupBy("label").agg(
        F.count_if(F.col("split") == "train").alias("train"), F.count_if(F.col("split") == "test").alias("test")
    )


def term_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training terms with dense ids from 1 in order of first appearance."""
    return _split(spark, tables_dir).vocabulary


def label_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct training labels numbered alphabetically from 0."""
    return ft.label_index(_split(spark, tables_dir).train_rows())


def nb_term_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-label term weights and label totals of the trained naive Bayes model."""
    return train_model(_split(spark, tables_dir)).weights


def nb_model_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The model's stored weights, read back from storage after saving twice."""
    split = _split(spark, tables_dir)
    path = run_dir(spark, "nb_model_store")
    model = train_model(split)
    model.save(path)
    model.save(path)
    return nb.NaiveBayesModel.load(spark, path).weights


def nb_document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score of every test row against every training label."""
    split = _split(spark, tables_dir)
    return score_tests(train_model(split), split)


def top_label_ranking(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """Each test row's ``k`` best labels."""
    split = _split(spark, tables_dir)
    return nb.rank_labels(score_tests(train_model(split), split), DOC, k)


def classifier_dimensions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of features (vocabulary size) and labels of the trained classifier."""
    return train_model(_split(spark, tables_dir)).dimensions()


def _hits(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    split = _split(spark, tables_dir)
    model = _model(spark, tables_dir, split)
    ranked = nb.rank_labels(score_tests(model, split), DOC, k)
    return nb.top_k_hits(ranked, split.test_rows().select(*DOC, "label"), DOC)


def per_label_top_k_accuracy(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """Top-k accuracy per true profession of the test rows."""
    return nb.accuracy(_hits(spark, tables_dir, k), ["label"]).select("label", "total", "hits", "accuracy")


def profession_classifier(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """Train, save, reload, score held-out rows and report top-k accuracy."""
    return nb.accuracy(_hits(spark, tables_dir, k))


def label_confusion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test rows counted by true profession and best-scoring (top-1) profession.

    A test label unseen in training still appears as a true label; its rows are counted
    against whatever label scored best.
    """
    split = _split(spark, tables_dir)
    best = nb.rank_labels(score_tests(train_model(split), split), DOC, 1).select(*DOC, F.col("label").alias("predicted"))
    truth = split.test_rows().select(*DOC, "label")
    return truth.join(best, DOC, "inner").groupBy("label", "predicted").agg(F.count("*").alias("rows"))


def profession_top_terms(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` terms with the largest training counts per profession."""
    weights = train_model(_split(spark, tables_dir)).weights
    top = top_k_per_group(weights, ["label"], [F.col("n").desc(), F.col("term").asc()], k, salt_col="term")
    return top.select("label", "rank", "term", "n", "weight")


def unlabelled_people_professions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most likely profession of listed people whose pages have no label line."""
    split = _split(spark, tables_dir)
    model = train_model(split)
    bags = pi.selected_bags(spark, tables_dir)
    names = primary_professions(spark, tables_dir)
    keyed = bags.withColumn("_key", strip_controls(F.col("title")))
    pages = keyed.join(names, keyed["_key"] == names["name"], "left_anti").drop("_key")
    return best_labels(model, pages)


def best_labels(model: nb.NaiveBayesModel, pages: DataFrame) -> DataFrame:
    """``dump_file, byte_offset, title, label, score``: each page's best label."""
    entries = pages.select(*DOC, F.inline("terms"))
    scores = nb.score(model, entries, pages.select(*DOC), DOC)
    best = nb.rank_labels(scores, DOC, 1).drop("rank")
    return pages.select(*DOC, "title").join(best, DOC, "inner")


def labeled_vector_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training vectors written twice in replace mode and read back from storage."""
    split = _split(spark, tables_dir)
    train = vectors(split).where(F.col("split") == "train").select(*DOC, "label", "indices", "values", "size")
    path = run_dir(spark, "labeled_vector_store")
    train.write.mode("overwrite").parquet(path)
    train.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def line_split_files(spark: SparkSession, tables_dir: str, ratio: int = 9, out_dir: str | None = None) -> DataFrame:
    """Pruned labelled index lines split into a training and a test dataset.

    Lines are numbered in written order (label, then page key); every ``ratio + 1``-th
    line, from the first, goes to test. Lines are kept unchanged.
    """
    pruned = ix.prune_rare_terms(profession_bag_rows(spark, tables_dir), DOC, 200)
    lines = labelled_lines(pruned)
    split = ft.capped_split(lines, ROW_ORDER, cap=None, ratio=ratio)
    base = out_dir or run_dir(spark, "line_split_files")
    for part in ("train", "test"):
        write_lines(split.where(F.col("split") == part).orderBy("i"), "value", f"{base}/{part}")
    return split.select(*DOC, "i", "split")


# -- reference SQL (DuckDB, over the input tables registered as views) -------------------

# Label lines ``name : a,b,c`` split into name and labels.
LABEL_FILE_ROWS_SQL = """
WITH l AS (
  SELECT line_no, line, strpos(line, ' : ') AS sep FROM professions WHERE strpos(line, ' : ') > 0
), r AS (
  SELECT line_no, substr(line, 1, sep - 1) AS name, substr(line, sep + 3) AS rest FROM l
)
SELECT line_no, name,
  CASE WHEN regexp_matches(rest, '^,+$') THEN CAST([] AS VARCHAR[])
       ELSE string_split(regexp_replace(rest, ',+$', ''), ',') END AS labels
FROM r
"""

# First label of each listed person's last label line.
PRIMARY_PROFESSIONS_SQL = f"""
SELECT name, arg_max(labels[1], line_no) AS label
FROM ({LABEL_FILE_ROWS_SQL})
WHERE len(labels) > 0 AND name IN (SELECT title FROM people_titles)
GROUP BY name
"""
