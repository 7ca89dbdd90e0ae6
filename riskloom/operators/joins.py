"""Choose a join strategy from the actual row count rather than a size estimate."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from riskloom.workspace import checkpoint

MAX_BROADCAST_ROWS = 200_000


def broadcast_if_small(
    lookup_df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Checkpoint a narrow lookup table and mark it for broadcast if it has at most ``max_rows`` rows."""
    checkpointed_df = checkpoint(lookup_df)
    return (
        broadcast(checkpointed_df)
        if checkpointed_df.count() <= max_rows
        else checkpointed_df
    )
