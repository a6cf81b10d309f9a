"""Spark jobs for running the evening sessions of a cohort-based online course."""

import sys

from pyspark import cloudpickle

from cohortflow.session import build_session
from cohortflow.settings import Settings, Wording

__all__ = ["Settings", "Wording", "build_session"]

# Pickle this package by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
