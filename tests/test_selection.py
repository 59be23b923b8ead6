import datetime as dt
import random

import pytest

from corpusflow import jobs
from corpusflow.plans import submissions
from tests.support import same_rows

WORDS = {"pets": "collar leash kennel paw", "trade": "tariff port cargo customs"}


def test_unknown_terms_equal_sql(spark, data_root):
    for tables in (f"{data_root}/sf0.01", f"{data_root}/odd"):
        assert same_rows(jobs.unknown_terms_by_day(spark, tables), tables, submissions.UNKNOWN_TERMS_BY_DAY_SQL)
