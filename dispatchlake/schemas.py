"""Table declarations for dispatch-study results.

Every table the library reads or writes is declared once here: its columns
and Spark types (bound to files by header name, never by position), which of
its text columns are cleaned, and the column it is partitioned by when stored.
The Spanish column names are the result files' own names and those of the
stored tables, so they are kept as they are.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()
D = T.DoubleType()
DT = T.DateType()
TS = T.TimestampNTZType()


def struct(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


@dataclass(frozen=True)
class FactDecl:
    """One result file of a study family.

    ``ids`` are integer identity columns, ``texts`` are text columns that are
    trimmed on load, ``bus_keys`` are text columns that are also lower-cased
    so they join regardless of case, ``raw_numbers`` are numeric columns that
    arrive as text and are parsed, ``measures`` are doubles passed through.
    """

    name: str
    family: str
    ids: tuple[str, ...]
    texts: tuple[str, ...]
    measures: tuple[str, ...]
    order: tuple[str, ...]
    bus_keys: tuple[str, ...] = ()
    raw_numbers: tuple[str, ...] = ()

    @property
    def input_schema(self) -> T.StructType:
        types = {}
        for c in self.order:
            if c in self.ids:
                types[c] = L
            elif c in self.measures:
                types[c] = D
            else:
                types[c] = S
        return struct(*[(c, types[c]) for c in self.order])


PROVENANCE = ("User", "DateStudy", "NameStudy")

# Block family: monthly stages split into load blocks, one row per
# hydrology label, block and element.
BLOCK_BUS = FactDecl(
    name="bar",
    family="block",
    ids=("Bloque", "BarNum"),
    texts=("BarNom",),
    bus_keys=("BarNom",),
    measures=("CMgBar", "DemBarP", "DemBarE", "PerBarP", "PerBarE", "BarRetP", "BarRetE"),
    order=("Hidro", "Bloque", "TipoEtapa", "BarNum", "BarNom", "CMgBar", "DemBarP",
           "DemBarE", "PerBarP", "PerBarE", "BarRetP", "BarRetE"),
)
BLOCK_PLANT = FactDecl(
    name="cen",
    family="block",
    ids=("Bloque", "CenNum", "CenBar"),
    texts=("CenNom", "BarNom"),
    bus_keys=("BarNom",),
    measures=("CenQgen", "CenPgen", "CenEgen", "CenInyP", "CenInyE", "CenRen", "CenCVar",
              "CenCostOp"),
    order=("Hidro", "Bloque", "TipoEtapa", "CenNum", "CenNom", "CenTip", "CenBar", "BarNom",
           "CenQgen", "CenPgen", "CenEgen", "CenInyP", "CenInyE", "CenRen", "CenCVar",
           "CenCostOp"),
)
BLOCK_LINE = FactDecl(
    name="lin",
    family="block",
    ids=("Bloque", "LinNum", "BarA", "BarB"),
    texts=("LinNom",),
    raw_numbers=("LinITP", "LinITE"),
    measures=("LinFluP", "LinFluE", "LinPerP", "LinPerE", "LinPer2P", "LinPer2E"),
    order=("Hidro", "Bloque", "TipoEtapa", "LinNum", "LinNom", "BarA", "BarB", "LinFluP",
           "LinFluE", "LinPerP", "LinPerE", "LinPer2P", "LinPer2E", "LinITP", "LinITE"),
)
BLOCK_CASCADE = FactDecl(
    name="ser",
    family="block",
    ids=("Bloque", "SerNum", "SerBar"),
    # The cascade's bus name is trimmed but keeps its case.
    texts=("SerNom", "BarNom"),
    measures=("SerQGen", "SerQVer", "SerPSom", "SerPSom2", "SerPGen", "SerAflu"),
    order=("Hidro", "Bloque", "TipoEtapa", "SerNum", "SerNom", "SerBar", "BarNom", "SerQGen",
           "SerQVer", "SerPSom", "SerPSom2", "SerPGen", "SerAflu"),
)
BLOCK_RESERVOIR = FactDecl(
    name="emb",
    family="block",
    ids=("Bloque", "EmbNum"),
    texts=("EmbNom",),
    raw_numbers=("EmbFac",),
    measures=("EmbVini", "EmbVfin", "EmbQgen", "EmbQver", "EmbQdef", "EmbPSom", "EmbPSom2",
              "EmbAflu"),
    order=("Hidro", "Bloque", "TipoEtapa", "EmbNum", "EmbNom", "EmbFac", "EmbVini", "EmbVfin",
           "EmbQgen", "EmbQver", "EmbQdef", "EmbPSom", "EmbPSom2", "EmbAflu"),
)

# Timestamp family: hourly, one row per simulation, hour and element.
TS_BUS = FactDecl(
    name="bar",
    family="timestamp",
    ids=("Simul", "Eta", "Blo", "BarNum"),
    texts=("BarNom",),
    measures=("CMgBar", "DemBar", "PerBar"),
    order=("Simul", "Eta", "Blo", "Date", "BarNum", "BarNom", "CMgBar", "DemBar", "PerBar"),
)
TS_PLANT = FactDecl(
    name="cen",
    family="timestamp",
    ids=("Simul", "Eta", "Blo", "CenNum", "CenBar"),
    texts=("CenNom", "CenTip", "BarNom", "Tecnologia"),
    measures=("CenQgen", "CenPgen", "PotMax"),
    order=("Simul", "Eta", "Blo", "Date", "CenNum", "CenNom", "CenTip", "CenBar", "BarNom",
           "Tecnologia", "CenQgen", "CenPgen", "PotMax"),
)
TS_LINE = FactDecl(
    name="lin",
    family="timestamp",
    ids=("Simul", "Eta", "Blo", "LinNum", "BarA", "BarB"),
    texts=("LinNom",),
    measures=("LinFlu", "LinPer", "LinPer2", "LinIT_UM", "FMax"),
    order=("Simul", "Eta", "Blo", "Date", "LinNum", "LinNom", "BarA", "BarB", "LinFlu",
           "LinPer", "LinPer2", "LinIT_UM", "FMax"),
)
TS_CASCADE = FactDecl(
    name="ser",
    family="timestamp",
    ids=("Simul", "Eta", "Blo", "SerNum", "SerBar"),
    texts=("SerNom", "SerTip"),
    measures=("SerQGen", "SerQVer", "SerPSom", "SerPGen"),
    order=("Simul", "Eta", "Blo", "Date", "SerNum", "SerNom", "SerTip", "SerBar", "SerQGen",
           "SerQVer", "SerPSom", "SerPGen"),
)
TS_RESERVOIR = FactDecl(
    name="emb",
    family="timestamp",
    ids=("Simul", "Eta", "Blo", "EmbNum"),
    texts=("EmbNom",),
    measures=("EmbFac", "EmbVini", "EmbVfin", "EmbQgen", "EmbQver", "EmbQdef", "EmbPsom"),
    order=("Simul", "Eta", "Blo", "Date", "EmbNum", "EmbNom", "EmbFac", "EmbVini", "EmbVfin",
           "EmbQgen", "EmbQver", "EmbQdef", "EmbPsom"),
)

BLOCK_FACTS = {d.name: d for d in (BLOCK_BUS, BLOCK_PLANT, BLOCK_LINE, BLOCK_CASCADE,
                                   BLOCK_RESERVOIR)}
TS_FACTS = {d.name: d for d in (TS_BUS, TS_PLANT, TS_LINE, TS_CASCADE, TS_RESERVOIR)}

# Dimensions of the block family, as they arrive.
CALENDAR_INPUT = struct(
    ("Bloque", L), ("Nombre", S), ("TipoEta", S), ("TipoBlo", S), ("Anno", L), ("Mes", L),
    ("Duracion", D), ("FactEner", D), ("PctjMes", D), ("Fecha", S), ("Categoria", S),
)
BUS_LOCATION_INPUT = struct(("Numero", L), ("Nombre", S), ("Longitud", D), ("Latitud", D))
# Owner files carry Central and Tipo; any further columns pass through as text.
PLANT_OWNER_INPUT = struct(("Central", S), ("Tipo", S), ("Empresa", S), ("Participacion", D))
SCENARIO_RANK_INPUT = struct(("Fecha", S), ("Sim", L), ("Index", L))

# Stored calendar: the block id is renamed so it never clashes with fact columns.
CALENDAR_COLUMNS = ("BloqueE", "Nombre", "TipoEta", "TipoBlo", "Anno", "Mes", "Duracion",
                    "FactEner", "PctjMes", "Fecha", "Categoria") + PROVENANCE

# Output column orders of the three marts.
BUS_MART_COLUMNS = ("Fecha", "Categoria", "Duracion", "Hidro", "BarNom", "CMg", "Demanda",
                    "User", "DateStudy", "NameStudy", "Anio")
PLANT_MART_COLUMNS = ("Fecha", "Hidro", "Categoria", "Type", "Horas", "CenNom", "BarNom",
                      "Despacho", "Produccion", "User", "DateStudy", "NameStudy")
PLANT_PRICE_COLUMNS = ("Fecha", "Hidro", "Categoria", "CenNom", "BarNom", "CMg", "Produccion",
                       "ordhid", "User", "DateStudy", "NameStudy")

# Columns each scenario query may return, case-sensitive, by stored table.
ALLOWED_COLUMNS = {
    "bar": ("Simul", "Eta", "Blo", "BarNum", "BarNom", "CMgBar", "DemBar", "PerBar", "Date"),
    "cen": ("Simul", "Eta", "Blo", "CenNum", "CenNom", "CenTip", "CenBar", "BarNom", "CenQgen",
            "CenPgen", "Tecnologia", "PotMax", "Date"),
    "lin": ("Simul", "Eta", "Blo", "LinNum", "LinNom", "BarA", "BarB", "LinFlu", "LinPer",
            "LinPer2", "LinIT_UM", "FMax", "Date"),
    "ser": ("Simul", "Eta", "Blo", "SerNum", "SerNom", "SerTip", "SerBar", "SerQGen", "SerQVer",
            "SerPSom", "SerPGen", "Date"),
    "emb": ("Simul", "Eta", "Blo", "EmbNum", "EmbNom", "EmbFac", "EmbVini", "EmbVfin", "EmbQgen",
            "EmbQver", "EmbQdef", "EmbPsom", "Date"),
}

# Warehouse layout: stored table suffix -> partition column (None: unpartitioned).
BLOCK_TABLE_PARTITIONS = {
    "bar": "Hidro", "cen": "Hidro", "lin": "Hidro", "ser": "Hidro", "emb": "Hidro",
    "eta": None, "barsl": "Hidro", "censl": "Hidro", "barcen": "ordhid",
}
TS_TABLE_PARTITIONS = {"bar": "Simul", "cen": "Simul", "lin": "Simul", "ser": "Simul",
                       "emb": "Simul"}

# Family prefixes of result files and stored tables.
FAMILY_PREFIX = {"block": "plp", "timestamp": "pcp"}

# Stored block-family tables, as the warehouse holds them.
STORED_BLOCK_BUS = struct(
    ("Hidro", S), ("Bloque", L), ("TipoEtapa", S), ("BarNom", S), ("BarNum", L), ("CMgBar", D),
    ("DemBarP", D), ("DemBarE", D), ("PerBarP", D), ("PerBarE", D), ("BarRetP", D), ("BarRetE", D),
    ("Longitud", D), ("Latitud", D), ("User", S), ("DateStudy", DT), ("NameStudy", S),
)
STORED_CALENDAR = struct(
    ("BloqueE", L), ("Nombre", S), ("TipoEta", S), ("TipoBlo", S), ("Anno", L), ("Mes", L),
    ("Duracion", D), ("FactEner", D), ("PctjMes", D), ("Fecha", DT), ("Categoria", S),
    ("User", S), ("DateStudy", DT), ("NameStudy", S),
)
STORED_TS_BUS = struct(
    ("Simul", L), ("Eta", L), ("Blo", L), ("Date", TS), ("BarNum", L), ("BarNom", S),
    ("CMgBar", D), ("DemBar", D), ("PerBar", D),
)
