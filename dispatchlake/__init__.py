"""Warehouse and analytics jobs for hydro-thermal dispatch study results on Spark.

Result files of dispatch studies (buses, plants, lines, hydro cascades and
reservoirs, in a block family and a timestamp family) are cleaned against
declared schemas, enriched with calendar, location, ownership and
hydrology-rank data, turned into price, demand and dispatch marts, and stored
as partitioned Parquet tables that can be queried by scenario.
"""

__version__ = "0.1.0"
