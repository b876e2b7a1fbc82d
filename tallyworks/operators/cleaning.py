"""String column cleaning."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import trim
from pyspark.sql.types import StringType

from tallyworks.functions.columns import quoted_col


def trim_strings(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Trim leading and trailing spaces from ``columns``, or from all string columns by default.

    Only U+0020 is trimmed; tabs and non-breaking spaces are kept. Column order is preserved.
    """
    if columns is None:
        columns = [
            field.name for field in df.schema if isinstance(field.dataType, StringType)
        ]
    return df.withColumns({name: trim(quoted_col(name)) for name in columns})
