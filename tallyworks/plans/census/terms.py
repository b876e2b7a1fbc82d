"""Register column names and population expressions shared by the census analyses."""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr

SECTION = "cod_seccion"
DISTRICT = "desc_distrito"
NEIGHBOURHOOD_CODE = "cod_barrio"
NEIGHBOURHOOD = "desc_barrio"
AGE = "cod_edad_int"
SPANISH_MEN = "espanoleshombres"
SPANISH_WOMEN = "espanolesmujeres"
FOREIGN_MEN = "extranjeroshombres"
FOREIGN_WOMEN = "extranjerosmujeres"

COUNT_COLUMNS = (SPANISH_MEN, SPANISH_WOMEN, FOREIGN_MEN, FOREIGN_WOMEN)
COLUMNS = (SECTION, DISTRICT, NEIGHBOURHOOD_CODE, NEIGHBOURHOOD, AGE, *COUNT_COLUMNS)
# Neighbourhood names are not unique across districts, so an area needs a composite key.
AREA_KEYS = (DISTRICT, NEIGHBOURHOOD)
# The grain of the register's counts, and the key that revisions apply to.
CELL_KEYS = (SECTION, AGE)

OLDEST_PLAUSIBLE_AGE = 120
FOCUS_DISTRICTS = ("BARAJAS", "CENTRO", "RETIRO")


def headcount(count_col: str) -> Column:
    """Return a count column with null and negative values replaced by 0."""
    return expr(f"greatest({count_col}, 0L)")


def spaniards() -> Column:
    """Return the row's number of Spanish residents."""
    return headcount(SPANISH_MEN) + headcount(SPANISH_WOMEN)


def foreigners() -> Column:
    """Return the row's number of foreign residents."""
    return headcount(FOREIGN_MEN) + headcount(FOREIGN_WOMEN)


def people() -> Column:
    """Return the row's total number of residents."""
    return spaniards() + foreigners()


def has_plausible_age() -> Column:
    """Check whether the row's age is in the plausible range. Evaluates to null if the age is null."""
    return col(AGE).between(0, OLDEST_PLAUSIBLE_AGE)
