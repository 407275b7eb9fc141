"""Run the streaming jobs to completion on a replay of a data directory.

Each query returns its job's final stored output. Outputs are written to the scratch directory.
"""

from pyspark.sql import DataFrame, SparkSession

from zonelake.functions.keys import ACCIDENTS, HOLIDAYS
from zonelake.plans.accident_table import AccidentTable
from zonelake.settings import Zones
from zonelake.sinks.restore import restore_deliveries
from zonelake.sources import tables
from zonelake.sources.deliveries import filter_by_dataset
from zonelake.sources.listing import list_deliveries
from zonelake.streaming import panels, revenue
from zonelake.workspace import new_scratch_path
