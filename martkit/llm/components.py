"""Connected components whose working tables belong to the corpus jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from martkit.llm.scratch import materialise
from martkit.operators import components


def connected_components(links: DataFrame) -> DataFrame:
    """As :func:`martkit.operators.components.connected_components`; :func:`~martkit.llm.scratch.settle`
    can delete what it writes."""
    return components.connected_components(links, materialise)
