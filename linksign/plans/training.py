"""Training jobs: hold-out reports, fold validation, sweeps and stored runs.

Every job parses its links once, where they are read, draws its random numbers on
the scanned rows (see :mod:`linksign.operators.sampling`) and persists the parsed
examples as vectors, so fits and scoring never re-parse the property text and no
shuffle carries it.  Model fitting is MLlib; evaluation is grouped DataFrame
aggregation, one job for all models of a sweep.
"""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linksign.operators import metrics as M
from linksign.operators import models as ML
from linksign.operators.ranking import exact_auc
from linksign.operators.sampling import (
    FOLD_SEED,
    POSITION,
    SAMPLE_SEED,
    SPLIT_SEED,
    bernoulli,
    fold_number,
    split_label,
    with_draws,
)
from linksign.operators.validation import WIDTH, check_links
from linksign.plans.settings import sweep_status
from linksign.sources.links import read_link_tables, read_table

log = logging.getLogger(__name__)

DEFAULT = ML.RunSettings()
ITERATION_CAPS = (1, 10, 100, 1000)
GRID_REG = (0.0, 0.01, 0.05)
GRID_L1 = (0.0, 0.8)
FOLDS = 4
PARALLEL_FITS = 4


def in_parallel(tasks: Sequence[Callable[[], object]], workers: int = PARALLEL_FITS) -> list:
    """Run independent fits as concurrent Spark jobs, results in task order.

    Each fit is a distributed job; running a few at once keeps executors busy
    while Spark's driver steps each optimizer between its jobs.
    """
    if len(tasks) <= 1 or workers <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=min(workers, len(tasks))) as pool:
        return list(pool.map(lambda t: t(), tasks))


def parse_examples(
    links: DataFrame,
    split_seed: int = SPLIT_SEED,
    fold_seed: int = FOLD_SEED,
    folds: int = FOLDS,
    train_share: float = 0.7,
    fraction: float = 1.0,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Every link row as model input: label, ``reason``, u_sample, u_fold, split, fold, vector.

    Rows that cannot be used have a ``reason`` and no vector.  ``u_sample`` (for
    row sampling), ``split`` and ``fold`` (from ``u_fold``) come from independent draws per row;
    ``fraction`` keeps that share of the rows.  The columns origin, post_id and
    row_position stay where ``links`` has them, and so do those named in ``keep``.
    """
    drawn = with_draws(links, u_sample=SAMPLE_SEED, u_split=split_seed, u_fold=fold_seed)
    checked = check_links(bernoulli(drawn, fraction, u="u_sample"), WIDTH)
    kept = [c for c in ("origin", "post_id", POSITION, *keep) if c in links.columns]
    vector = F.when(F.col("reason").isNull(), array_to_vector(F.slice("props", 1, WIDTH)))
    return checked.select(
        *kept, "label", "reason", "u_sample", "u_fold",
        split_label("u_split", train_share).alias("split"),
        fold_number("u_fold", folds).alias("fold"),
        vector.alias(ML.RAW),
    )


def usable(parsed: DataFrame) -> DataFrame:
    """The valid rows of :func:`parse_examples`."""
    return parsed.where(F.col("reason").isNull()).drop("reason")


def link_examples(
    spark: SparkSession, tables_dir: str, origins: Sequence[str] | None = None, persist: bool = True, **options
) -> DataFrame:
    """Valid links of a table folder as model input, persisted unless ``persist=False``.

    ``options`` are those of :func:`parse_examples`.
    """
    raw = read_link_tables(spark, tables_dir, positions=True)
    if origins is not None:
        raw = raw.where(F.col("origin").isin(*origins))
    ex = usable(parse_examples(raw, **options))
    return ex.persist(StorageLevel.MEMORY_AND_DISK) if persist else ex


@dataclass
class Holdout:
    """A fitted hold-out run: its examples, model and scored rows."""

    settings: ML.RunSettings
    examples: DataFrame
    model: PipelineModel
    scored: DataFrame


def holdout(examples: DataFrame, s: ML.RunSettings) -> Holdout:
    """Fit ``s`` on the ``train`` rows and score every row."""
    train = examples.where(F.col("split") == "train")
    model = ML.fit(s, train)
    kept = [c for c in ("origin", "post_id", "label", "split", "fold") if c in examples.columns]
    scored = ML.score(model, examples, keep=kept)
    return Holdout(s, examples, model, scored)


REPORT_SCHEMA = T.StructType(
    [T.StructField("model", T.StringType())]
    + [T.StructField(c, T.LongType()) for c in ("valid_rows", "train_rows", "test_rows")]
    + [T.StructField("class_balance", T.DoubleType())]
    + [T.StructField(c, T.LongType()) for c in ("tp", "fp", "tn", "fn")]
    + [
        T.StructField(c, T.DoubleType())
        for c in ("train_accuracy", "test_accuracy", "precision", "recall", "fpr", "auc_hard", "auc_score")
    ]
)


def report_row(h: Holdout) -> tuple:
    """The one-row hold-out report; the rows are scored once for all of it."""
    by = {r.split: r for r in M.evaluate(h.scored, ["split"]).collect()}
    tr, te = by.get("train"), by.get("test")

    def g(r, k, default=None):
        return getattr(r, k) if r is not None else default

    n_tr, n_te = g(tr, "n_rows", 0), g(te, "n_rows", 0)
    return (
        h.settings.model_type, n_tr + n_te, n_tr, n_te, (tr.tp + tr.fn) / n_tr if n_tr else None,
        g(te, "tp", 0), g(te, "fp", 0), g(te, "tn", 0), g(te, "fn", 0),
        g(tr, "accuracy"), g(te, "accuracy"), g(te, "precision"), g(te, "recall"),
        g(te, "fpr"), g(te, "auc_hard"), g(te, "auc_score"),
    )


@dataclass
class HoldoutReport:
    """What a hold-out run found, as small tables."""

    metrics: DataFrame  # one row
    outcomes: DataFrame  # rows and predictions per split and label, always four rows
    invalid_rows: dict[str, int]  # rows left out, by reason
    predictions: DataFrame  # a few scored test rows


def holdout_report(links: DataFrame, s: ML.RunSettings = DEFAULT, shown: int = 25) -> HoldoutReport:
    """Fit on about 70% of the valid rows of ``links`` and report on training and test rows.

    ``links`` has the columns of a body-link file, from whatever source.  Rows are
    parsed once; the invalid ones stay in the persisted table only to be counted.
    Raises ``ValueError`` when the training rows lack a class.
    """
    spark = links.sparkSession
    parsed = parse_examples(links, split_seed=s.split_seed, train_share=s.train_share, fraction=s.fraction)
    parsed.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        invalid = {r.reason: r["count"] for r in parsed.where("reason is not null").groupBy("reason").count().collect()}
        log.info("left out %d invalid rows: %s", sum(invalid.values()), invalid)
        h = holdout(usable(parsed), s)
        found = {(r.split, r.label): r for r in M.crosstab(h.scored, ["split"]).collect()}
        cells = [(split, label, found.get((split, label))) for split in ("train", "test") for label in (0, 1)]
        outcomes = [(s_, y, r.pred_0 + r.pred_1 if r else 0, r.pred_0 if r else 0, r.pred_1 if r else 0) for s_, y, r in cells]
        test = h.scored.where("split = 'test'").select("post_id", "label", "score", "prediction")
        predictions = test.orderBy("post_id", "score").limit(shown).collect()
        return HoldoutReport(
            spark.createDataFrame([report_row(h)], REPORT_SCHEMA),
            spark.createDataFrame(outcomes, "split string, label int, n_rows bigint, pred_0 bigint, pred_1 bigint"),
            invalid,
            spark.createDataFrame(predictions, test.schema),
        )
    finally:
        parsed.unpersist()


def sign_report(spark: SparkSession, tables_dir: str, s: ML.RunSettings = DEFAULT) -> DataFrame:
    """Hold-out report of one run over both link tables: one row of metrics."""
    return holdout_report(read_link_tables(spark, tables_dir, positions=True), s).metrics


def sign_report_logistic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The default run: class-weighted logistic regression, hold-out report."""
    return sign_report(spark, tables_dir, DEFAULT)


def sign_report_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hold-out report of an unweighted random forest, 20 trees of depth 5."""
    return sign_report(spark, tables_dir, DEFAULT.with_(model_type="random_forest"))


def _fold_fits(
    data: DataFrame, candidates: Sequence[ML.RunSettings], folds: Sequence[int]
) -> DataFrame:
    """Fit every logistic candidate on every fold's complement; score the fold's rows.

    Fits run concurrently.  The candidates of a fold share its class weights and
    scaler, which depend on the rows alone.  Returns the held-out scored rows of all fits with
    ``candidate`` and ``fold`` columns, ready for one grouped evaluation.
    """
    jobs = [(f, i, s) for f in folds for i, s in enumerate(candidates)]

    def fitting_rows(f: int) -> DataFrame:
        return data.where(F.col("fold") != f)

    def prepare(f: int):
        return lambda: Pipeline(stages=ML.preparation()).fit(fitting_rows(f))

    prepared = dict(zip(folds, in_parallel([prepare(f) for f in folds])))

    def task(f: int, s: ML.RunSettings):
        return lambda: ML.fit_prepared(s, prepared[f], fitting_rows(f))

    models = in_parallel([task(f, s) for f, _, s in jobs])
    parts = []
    for (f, i, _), model in zip(jobs, models):
        sc = ML.score(model, data.where(F.col("fold") == f), keep=["label"])
        parts.append(sc.select(F.lit(i).alias("candidate"), F.lit(f).alias("fold"), "label", "score"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def sign_report_crossval(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Default run with 4-fold validation on the training rows, plus the refit's test AUC.

    Folds 1..4: fit on the other training folds, AUC on the fold.  Fold 0:
    refit on all training rows, AUC on the test rows.
    """
    ex = link_examples(spark, tables_dir)
    try:
        train = ex.where(F.col("split") == "train")
        folds = list(range(1, FOLDS + 1))
        held = _fold_fits(train, [DEFAULT], folds)
        refit = holdout(ex, DEFAULT).scored.where(F.col("split") == "test")
        held = held.unionByName(
            refit.select(F.lit(0).alias("candidate"), F.lit(0).alias("fold"), "label", "score")
        )
        auc = {r.fold: r.auc_score for r in exact_auc(held, ["fold"]).collect()}
        sizes = {r.fold: r.n for r in train.groupBy("fold").agg(F.count(F.lit(1)).alias("n")).collect()}
        n_train = sum(sizes.values())
        n_test = ex.where(F.col("split") == "test").count()
    finally:
        ex.unpersist()
    rows = [(0, n_train, n_test, auc.get(0))] + [
        (f, n_train - sizes.get(f, 0), sizes.get(f, 0), auc.get(f)) for f in folds
    ]
    return spark.createDataFrame(rows, "fold int, fit_rows bigint, eval_rows bigint, auc_score double")


def cross_validate_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Penalty settings of the weighted logistic model chosen by 4-fold ROC AUC.

    Scaling and class weights are refitted inside each fold.  Ties go to the
    smaller penalty, then the smaller L1 share.
    """
    grid = [DEFAULT.with_(reg=r, l1_ratio=a) for r in GRID_REG for a in GRID_L1]
    # Without a penalty the L1 share has no effect, so one fit serves all shares.
    fitted = [g for g in grid if g.reg or g.l1_ratio == GRID_L1[0]]
    ex = link_examples(spark, tables_dir)
    try:
        held = _fold_fits(ex, fitted, list(range(1, FOLDS + 1)))
        per_fold = exact_auc(held, ["candidate", "fold"])
        found = {
            r.candidate: r.mean_auc
            for r in per_fold.groupBy("candidate").agg(F.avg("auc_score").alias("mean_auc")).collect()
        }
    finally:
        ex.unpersist()
    means = {
        i: found.get(next(k for k, f in enumerate(fitted) if f.reg == g.reg and (not g.reg or f.l1_ratio == g.l1_ratio)))
        for i, g in enumerate(grid)
    }
    order = sorted(means, key=lambda i: (-(means[i] if means[i] is not None else float("-inf")), grid[i].reg, grid[i].l1_ratio))
    best = order[0]
    rows = [(g.reg, g.l1_ratio, means.get(i), i == best) for i, g in enumerate(grid)]
    return spark.createDataFrame(rows, "reg double, elastic double, mean_auc double, chosen boolean")


def iteration_cap_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The default model fitted with caps 1, 10, 100 and 1000 on one shared split."""
    ex = link_examples(spark, tables_dir)
    try:
        train = ex.where(F.col("split") == "train")
        bal = train.agg(
            F.count(F.lit(1)).alias("n"), F.avg(F.col("label").cast("double")).alias("r")
        ).first()
        r = float(bal.r)
        parts, iters = [], {}
        models = in_parallel(
            [(lambda c=cap: ML.fit(DEFAULT.with_(max_iter=c), train)) for cap in ITERATION_CAPS]
        )
        for cap, model in zip(ITERATION_CAPS, models):
            iters[cap] = int(ML.classifier_stage(model).summary.totalIterations)
            sc = ML.score(model, ex, keep=["label", "split"])
            parts.append(sc.withColumn("max_iter", F.lit(cap)))
        scored = parts[0]
        for p in parts[1:]:
            scored = scored.unionByName(p)
        w = F.when(F.col("label") == 0, F.lit(r)).otherwise(F.lit(1.0 - r))
        p_true = F.when(F.col("label") == 1, F.col("score")).otherwise(1.0 - F.col("score"))
        loss = -F.log(F.greatest(p_true, F.lit(1e-300)))
        tr = scored.where(F.col("split") == "train").groupBy("max_iter").agg(
            F.count(F.lit(1)).alias("train_rows"),
            (F.sum(w * loss) / F.sum(w)).alias("train_loss"),
        )
        te_rows = scored.where(F.col("split") == "test")
        te = M.with_rates(M.outcome_counts(te_rows, ["max_iter"])).select(
            "max_iter", F.col("n_rows").alias("test_rows"), F.col("accuracy").alias("test_accuracy")
        )
        auc = exact_auc(te_rows, ["max_iter"])
        res = tr.join(te, "max_iter").join(auc, "max_iter").collect()
    finally:
        ex.unpersist()
    rows = [
        (x.max_iter, iters[x.max_iter], x.train_rows, x.test_rows, x.train_loss, x.test_accuracy, x.auc_score)
        for x in sorted(res, key=lambda x: x.max_iter)
    ]
    return spark.createDataFrame(
        rows,
        "max_iter int, iterations int, train_rows bigint, test_rows bigint, "
        "train_loss double, test_accuracy double, auc_score double",
    )


def _coefficients(model: PipelineModel) -> list[tuple[str, float]]:
    lr = ML.classifier_stage(model)
    return [("intercept", float(lr.intercept))] + [
        (f"p{i + 1}", float(c)) for i, c in enumerate(lr.coefficients.toArray())
    ]


def train_logistic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coefficients of the class-weighted, unpenalized logistic model on all valid links."""
    ex = link_examples(spark, tables_dir)
    try:
        rows = _coefficients(ML.fit(DEFAULT, ex))
    finally:
        ex.unpersist()
    return spark.createDataFrame(rows, "term string, coefficient double")


def train_elastic_net(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coefficients of the weighted logistic model with penalty 0.05 and L1 share 0.8."""
    ex = link_examples(spark, tables_dir)
    try:
        rows = _coefficients(ML.fit(DEFAULT.with_(reg=0.05, l1_ratio=0.8), ex))
    finally:
        ex.unpersist()
    return spark.createDataFrame(rows, "term string, coefficient double")


def train_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature importances of the unweighted forest of 20 trees of depth 5."""
    ex = link_examples(spark, tables_dir)
    try:
        model = ML.fit(DEFAULT.with_(model_type="random_forest"), ex)
        imp = ML.classifier_stage(model).featureImportances.toArray()
    finally:
        ex.unpersist()
    rows = [(i + 1, float(v)) for i, v in enumerate(imp)]
    return spark.createDataFrame(rows, "feature int, importance double")


def score_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The default model fitted on body-file links, scoring every valid title-file link."""
    body = link_examples(spark, tables_dir, origins=["body"])
    try:
        model = ML.fit(DEFAULT, body)
    finally:
        body.unpersist()
    title = link_examples(spark, tables_dir, origins=["title"], persist=False)
    return ML.score(model, title, keep=["post_id", "label"])


SWEEP_SCHEMA = (
    "config_id bigint, status string, model_type string, sampled_rows bigint, train_rows bigint, "
    "test_rows bigint, iterations int, test_accuracy double, auc_hard double, auc_score double"
)


def settings_from_row(row) -> ML.RunSettings:
    """Run settings of one ``run_settings`` row; a fraction of 1 or more means all rows."""
    return DEFAULT.with_(
        model_type=row.model_type, reg=float(row.reg_param), l1_ratio=float(row.elastic_param),
        max_iter=int(row.max_iter), max_depth=int(row.max_depth), num_trees=int(row.num_trees),
        cross_val=bool(row.cross_val), folds=int(row.folds), fraction=float(row.fraction),
    )


def settings_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One hold-out run per stored parameter set; invalid sets are marked, not fitted.

    Validation with an empty parameter grid picks the same model as a plain
    fit, so runs asking for it are fitted once on their training rows.  Sets that
    differ only in the iteration cap share a model where it ended within both caps.
    """
    settings = read_table(spark, tables_dir, "run_settings")
    rows = settings.select("*", sweep_status().alias("status")).orderBy("config_id").collect()
    ex = link_examples(spark, tables_dir)
    out, scored_parts, sizes = [], [], {}
    try:
        alike: dict[ML.RunSettings, list] = {}  # stored sets by what their fits have in common
        for row in rows:
            if row.status == "ok":
                alike.setdefault(settings_from_row(row).with_(max_iter=0, cross_val=False, folds=0), []).append(row)

        def run(group):
            """Counts, iterations and the set whose scored rows to use, per set; and the scored rows."""
            sub = bernoulli(ex, settings_from_row(group[0]).fraction, u="u_sample")
            counts = sub.groupBy("split", "label").count().collect()
            if len({c.label for c in counts if c.split == "train"}) < 2:
                # A small sample can leave the training rows with one class or none:
                # the run keeps its row counts and gets no model metrics.
                return {row.config_id: (counts, None, None) for row in group}, []
            found, parts, it, fitted = {}, [], None, None
            for row in sorted(group, key=lambda r: -r.max_iter):
                if fitted is None or (it is not None and it > row.max_iter):
                    s, fitted = settings_from_row(row), row.config_id
                    model = ML.fit(s, sub.where(F.col("split") == "train"))
                    if s.model_type == "logistic_regression":
                        it = int(ML.classifier_stage(model).summary.totalIterations)
                    sc = ML.score(model, sub.where(F.col("split") == "test"), keep=["label"])
                    parts.append(sc.withColumn("config_id", F.lit(fitted).cast("bigint")))
                found[row.config_id] = (counts, it, fitted)
            return found, parts

        for found, parts in in_parallel([(lambda g=g: run(g)) for g in alike.values()]):
            sizes.update(found)
            scored_parts += parts
        metrics = {}
        if scored_parts:
            scored = scored_parts[0]
            for p in scored_parts[1:]:
                scored = scored.unionByName(p)
            ev = M.evaluate(scored, ["config_id"]).collect()
            metrics = {r.config_id: r for r in ev}
    finally:
        ex.unpersist()
    for row in rows:
        if row.status != "ok":
            out.append((row.config_id, row.status, row.model_type) + (None,) * 7)
            continue
        counts, it, fitted = sizes[row.config_id]
        n = Counter()
        for c in counts:
            n[c.split] += c["count"]
        m = metrics.get(fitted)
        out.append((
            row.config_id, "ok", row.model_type, n["train"] + n["test"], n["train"], n["test"], it,
            m.accuracy if m else None, m.auc_hard if m else None, m.auc_score if m else None,
        ))
    return spark.createDataFrame(out, SWEEP_SCHEMA)


def crossval_by_settings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored parameter set that asks for validation, with its own model and number of folds.

    Folds 1 and up: fitted on the other folds of the training rows, tested on the
    fold.  Fold 0: fitted on all training rows, tested on the test rows.  Scaling
    and class weights come from the fitting rows.  Figures are null where those lack
    a class.  Settings that cannot run are left out.
    """
    stored_sets = read_table(spark, tables_dir, "run_settings").where("cross_val").where(sweep_status() == "ok")
    sets = {r.config_id: settings_from_row(r) for r in stored_sets.orderBy("config_id").collect()}
    ex = link_examples(spark, tables_dir)
    try:
        def rows_of(s: ML.RunSettings) -> DataFrame:
            """The sampled rows with the part they are tested in."""
            part = F.when(F.col("split") == "train", fold_number("u_fold", s.folds)).otherwise(0)
            return bernoulli(ex, s.fraction, u="u_sample").withColumn("fold", part)

        sizes = {c: {(r.fold, r.label): r["count"] for r in rows_of(s).groupBy("fold", "label").count().collect()} for c, s in sets.items()}

        def fitting_rows(config: int, fold: int) -> Counter:
            """Rows per label that the model of a fold is fitted on."""
            n = Counter()
            for (part, label), count in sizes[config].items():
                if part not in (0, fold):
                    n[label] += count
            return n

        def run(config: int, fold: int):
            def scored() -> DataFrame:
                s, rows = sets[config], rows_of(sets[config])
                model = ML.fit(s, rows.where((F.col("fold") != 0) & (F.col("fold") != fold)))
                out = ML.score(model, rows.where(F.col("fold") == fold), keep=["fold", "label"])
                return out.withColumn("config_id", F.lit(config).cast("bigint"))
            return scored

        parts = [(c, f) for c, s in sets.items() for f in range(s.folds + 1)]
        scored = in_parallel([run(c, f) for c, f in parts if len(fitting_rows(c, f)) == 2])
        found = {}
        if scored:
            every = reduce(DataFrame.unionByName, scored)
            found = {(r.config_id, r.fold): r for r in M.evaluate(every, ["config_id", "fold"]).collect()}
    finally:
        ex.unpersist()
    out = []
    for c, f in parts:
        tested = sum(n for (part, _), n in sizes[c].items() if part == f)
        r = found.get((c, f))
        out.append((
            c, sets[c].model_type, f, sum(fitting_rows(c, f).values()), tested,
            r.accuracy if r else None, r.auc_score if r else None,
        ))
    return spark.createDataFrame(
        out, "config_id bigint, model_type string, fold int, fit_rows bigint, eval_rows bigint, accuracy double, auc_score double"
    )
