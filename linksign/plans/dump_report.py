"""The default training run from a folder of tab-separated link files."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linksign.operators.models import RunSettings
from linksign.operators.sampling import SAMPLE_SEED, bernoulli
from linksign.operators.validation import valid_links
from linksign.plans.link_checks import profile_valid
from linksign.plans.training import DEFAULT, HoldoutReport, holdout_report
from linksign.sources.links import read_dump_folder

log = logging.getLogger(__name__)


class DumpReport(NamedTuple):
    rows: int  # rows read, after sampling
    columns: list[str]
    profile: DataFrame  # one row per column of the valid links
    run: HoldoutReport


def report_dump_folder(
    spark: SparkSession, folder: str, fraction: float = 1.0, settings: RunSettings = DEFAULT, null_value: str | None = None
) -> DumpReport:
    """Read a folder of link files, profile them, fit the classifier and report its outcomes.

    ``fraction`` is each row's probability of being kept.  Fails when a file's
    header is not one of a link file, or when the training rows lack a class.
    The figures are also logged: size and columns, the summary of each column, the
    invalid rows left out, and 25 test predictions.
    """
    links = bernoulli(read_dump_folder(spark, folder, null_value), fraction, SAMPLE_SEED)
    rows = links.agg(F.count(F.lit(1))).first()[0]
    log.info("%d rows with the columns %s", rows, links.columns)
    profile = profile_valid(valid_links(links))
    profile = spark.createDataFrame(profile.collect(), profile.schema)  # small: keep it, not the plan
    run = holdout_report(links, settings)
    for title, table in (("columns", profile), ("test predictions", run.predictions)):
        log.info("%s:\n%s", title, "\n".join(str(r.asDict()) for r in table.collect()))
    return DumpReport(rows, links.columns, profile, run)
