"""Appointment-slot analytics and no-show prediction on Spark.

Jobs are defined in ``slotcast.plans`` and ``slotcast.streaming``. This module exports the API for
configuring them and reading their stored output.
"""

from slotcast.models.experiment import Experiment
from slotcast.models.newton import ConvergenceError, Solver
from slotcast.models.resampling import Rebalancing
from slotcast.models.serving import StoredModel
from slotcast.session import start_session
from slotcast.settings import ClinicRules, FeatureRules
from slotcast.sources.schemas import SchemaError
from slotcast.sources.tables import KeyedTable, StoredTable, load, save
from slotcast.sources.warehouse import Warehouse
from slotcast.streaming.runner import Pace

__all__ = [
    "ClinicRules",
    "ConvergenceError",
    "Experiment",
    "FeatureRules",
    "KeyedTable",
    "Pace",
    "Rebalancing",
    "SchemaError",
    "Solver",
    "StoredModel",
    "StoredTable",
    "Warehouse",
    "load",
    "save",
    "start_session",
]
