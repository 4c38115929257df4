"""Setting bad logs aside, so that one of them never stops the analysis of the others."""

import logging
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagescope.errors import BadLogError
from stagescope.sources.sinks import write_table
from stagescope.sources.workspace import checkpoint

log = logging.getLogger(__name__)

_MAX_LOGS_IN_MESSAGE = 20


def set_aside(problems: DataFrame, output: str, strict: bool = False) -> DataFrame:
    """Store and announce what is wrong with logs, and return ``problems`` with a ``note`` on each.

    ``problems`` has ``log_id``, ``reason``, ``line_number`` and ``detail``. Truncated logs
    are still analysed and go to the ``warnings`` table; all others go to ``quarantine``, and with
    ``strict`` the first of them fails the job.
    """
    note = """
        if(reason = 'truncated',
           concat('warning: the last line, ', line_number, ', is cut off and was skipped'),
           concat_ws(' ', 'not analysed:', reason, concat('at line ', line_number), concat('(', detail, ')')))"""
    problems = checkpoint(problems.withColumn("note", F.expr(note)))
    truncated = F.col("reason") == "truncated"
    write_table(problems.filter(truncated), f"{output}/warnings")
    write_table(problems.filter(~truncated), f"{output}/quarantine")

    worst = problems.orderBy(truncated, "log_id").take(_MAX_LOGS_IN_MESSAGE + 1)
    if strict and worst and worst[0].reason != "truncated":
        raise BadLogError(
            f"{worst[0].log_id}: {worst[0].note}; see {output}/quarantine"
        )
    for problem in worst[:_MAX_LOGS_IN_MESSAGE]:
        log.warning("%s: %s", problem.log_id, problem.note)
    if len(worst) > _MAX_LOGS_IN_MESSAGE:
        log.warning(
            "more logs have problems; all are listed in %s/quarantine and %s/warnings",
            output,
            output,
        )
    return problems


@contextmanager
def setting_aside(
    problems: DataFrame, output: str, strict: bool = False
) -> Iterator[Future[DataFrame]]:
    """Do ``set_aside`` while a block runs, as its jobs are too small to keep a cluster busy by themselves.

    With ``strict`` the block waits for it, so that a job which is to fail writes no result.
    """
    with ThreadPoolExecutor(1) as helper:
        noted = helper.submit(
            inheritable_thread_target(problems.sparkSession)(set_aside),
            problems,
            output,
            strict,
        )
        if strict:
            noted.result()
        yield noted
        noted.result()
