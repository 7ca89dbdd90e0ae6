"""Euclidean k-nearest-neighbour search, implemented as a spatial self-join.

1. Partition the space into cells with roughly equal row counts, based on samples.
2. Search each row's home cell. The distance to its k-th neighbour there is its search radius.
3. Probe only the other cells within that radius, and merge the results.

No nearer row can lie outside the radius, so the result is exact without a cross join. Duplicate
vectors cannot be separated by any split. In cells they skew, only the first few duplicates remain
candidates, and the queries for that cell are salted across multiple tasks.

Exact search uses axis-aligned splits, which prune the most cells in low dimensions. Approximate
search uses cluster centres, which keep the most neighbours in the home cell in high dimensions.
"""

import logging
import math
import pickle
from collections.abc import Callable, Iterator, Sequence
from dataclasses import astuple
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, collect_list, expr, inline_outer
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from riskloom.functions.sql_text import quoted
from riskloom.operators import cells, centres
from riskloom.operators.cells import SplitTree, to_list_array, to_matrix, nearest
from riskloom.operators.centres import CentreTree
from riskloom.operators.columns import union_by_name
from riskloom.operators.joins import broadcast_if_small
from riskloom.sources.small_tables import create_local_dataframe
from riskloom.workspace import checkpoint

logger = logging.getLogger(__name__)

# Pickle the geometry modules by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(cells)
cloudpickle.register_pickle_by_value(centres)

MIN_CELL_ROWS = 4_096
MAX_CELL_ROWS = 65_536
MAX_CELL_VALUES = 4_000_000

# Caps the broadcast tree at about 100 MB. Beyond this, cell size grows instead of cell count.
MAX_CELLS = 1 << 20
# The same cap for centres. Beyond this, axis-aligned splits reach the same recall with more probes.
MAX_CENTRE_VALUES = 12_000_000

TRIAL_ROWS = 1_000

# Up to this many query rows are broadcast, which avoids shuffling the candidates.
MAX_SCANNING_ROWS = 5_000

_CELLS_BEFORE_GROWING = 16
_SAMPLES_PER_CELL = 64
_CELLS_PER_SPLIT = 256

# Maximum queries per task, as a multiple of the target rows per cell.
_SEARCHES_PER_ROW = 4


def nearest_neighbours(
    points_df: DataFrame,
    keys: Sequence[str],
    k: int,
    *,
    carry: Sequence[str] = (),
    recall: float = 1.0,
    cell_rows: int | None = None,
) -> DataFrame:
    """Add ``neighbours``: each row's ``k`` nearest other rows, or all others if there are fewer.

    Args:
        points_df: Rows with ``features``, equal-length arrays of finite doubles.
        keys: Non-null columns that uniquely identify a row. Distance ties go to the lower key.
        k: The number of neighbours.
        carry: Additional columns to include for each neighbour, which avoids a later join.
        recall: The target fraction of true neighbours to find. Below 1, the search radius is
            reduced by a factor calibrated on a sample of about ``TRIAL_ROWS`` rows.
        cell_rows: Target rows per cell; by default derived from the size of the data.

    Returns:
        The input with an array of ``(distance, *keys, *carry)``, nearest first.
    """
    search = _KnnSearch(
        points_df, keys, carry, k + 1, cell_rows, around_centres=recall < 1
    )
    matches_df = search.at_home()
    if search.cell_goal > 1:
        matches_df = checkpoint(matches_df)
        radius_scale = search.reach_for(matches_df, recall) if recall < 1 else 1.0
        if radius_scale > 0:
            matches_df = search.merge(
                matches_df, search.away(matches_df, matches_df, radius_scale)
            )

    return search.without_itself(matches_df, points_df.columns)


def nearest_cross_class_neighbours(
    points_df: DataFrame,
    keys: Sequence[str],
    class_column: str,
    first_class: int,
    *,
    recall: float = 1.0,
    cell_rows: int | None = None,
) -> DataFrame:
    """Find the nearest neighbour of each row that may be in a mutually nearest cross-class pair.

    Each such pair has one row whose ``class_column`` is ``first_class``. Initially only those rows
    probe other cells, and only for the opposite class. Rows in the remaining candidate pairs are
    then searched against all rows, giving the same result as ``nearest_neighbours``. This is
    cheapest when ``first_class`` is the denser class.
    """
    search = _KnnSearch(
        points_df, keys, [class_column], 2, cell_rows, around_centres=recall < 1
    )
    matches_df = search.at_home()
    if search.cell_goal > 1:
        matches_df = checkpoint(matches_df)
        radius_scale = search.reach_for(matches_df, recall) if recall < 1 else 1.0
        if radius_scale > 0:
            is_first_class = f"{quoted(class_column)} = {first_class}"
            first_class_df = matches_df.where(is_first_class)
            merged_df = search.merge(
                first_class_df,
                search.away(
                    first_class_df,
                    matches_df,
                    radius_scale,
                    among=f"NOT ({is_first_class})",
                ),
            )
            neighbour_keys = ", ".join(
                f"_other.{quoted(key)} AS {quoted(key)}" for key in keys
            )
            pair_keys_df = (
                search.without_itself(merged_df, keys)
                .selectExpr("*", "get(neighbours, 0) AS _other")
                .where(f"NOT (_other.{is_first_class})")
                .selectExpr(
                    f"inline(array(struct({search.key_list}), struct({neighbour_keys})))"
                )
            )
            queries_df = checkpoint(
                matches_df.join(broadcast_if_small(pair_keys_df), list(keys), "semi")
            )
            probe_cells = (
                search.scan if queries_df.count() <= MAX_SCANNING_ROWS else search.away
            )
            matches_df = search.merge(
                queries_df, probe_cells(queries_df, matches_df, radius_scale)
            )
    return search.without_itself(matches_df, points_df.columns)


def _target_rows_per_cell(num_rows: int, num_features: int) -> int:
    even_split_rows = max(num_rows // _CELLS_BEFORE_GROWING, MIN_CELL_ROWS)
    return max(
        min(even_split_rows, MAX_CELL_ROWS, MAX_CELL_VALUES // num_features),
        num_rows // MAX_CELLS,
    )


class _KnnSearch:
    """The stages of a search for each row's ``num_nearest`` nearest rows, including the row itself.

    Within a cell, rows with a ``_radius`` are queries and rows flagged ``_offered`` are candidates.
    """

    def __init__(
        self,
        points_df: DataFrame,
        keys: Sequence[str],
        carry: Sequence[str],
        num_nearest: int,
        cell_rows: int | None,
        around_centres: bool,
    ):
        self.spark = points_df.sparkSession
        self.keys = list(keys)
        self.reported = [*keys, *carry]
        self.wanted = num_nearest
        self.key_list = ", ".join(map(quoted, keys))
        self.rows, self.width = points_df.selectExpr(
            "count(1)", "coalesce(max(size(features)), 1)"
        ).first()
        self.cell_rows = cell_rows or _target_rows_per_cell(self.rows, self.width)
        self.cell_goal = self.rows / self.cell_rows
        centres_fit = self.cell_goal * self.width <= MAX_CENTRE_VALUES
        self.kind = CentreTree if around_centres and centres_fit else SplitTree
        self.tree = self._cut_space(points_df)
        self.placed = points_df.withColumn("_cell", self._cell_in(self.tree))
        self.crowded = self._busy_cells(self.placed)

    def at_home(self) -> DataFrame:
        """Search each point's home cell, adding its ``_cell`` and its matches as ``_found``."""
        search_df = self.placed.selectExpr(
            "*", "double('inf') AS _radius", f"NOT {self._in_crowd()} AS _offered"
        )
        search_df = self._to_one_task(search_df, self.crowded)
        if self.crowded:
            search_df = union_by_name(
                [search_df, self._to_all_tasks(self._first_copies, self.crowded)]
            )
        return self._search_cells(search_df, self.placed.columns)

    def away(
        self,
        queries_df: DataFrame,
        home_df: DataFrame,
        radius_scale: float,
        among: str = "true",
    ) -> DataFrame:
        """Search other cells within each query's scaled radius for candidates matching ``among``."""
        tasks_per_cell = self._busy_cells(queries_df, radius_scale)
        probes_df = self._to_one_task(
            self._visits(queries_df, radius_scale), tasks_per_cell
        )
        search_df = union_by_name(
            [
                probes_df,
                self._to_all_tasks(
                    self._thinned_offers(home_df).where(among), tasks_per_cell
                ),
            ]
        )
        return self._search_cells(search_df, [*self.keys, "_reach"])

    def scan(
        self, queries_df: DataFrame, home_df: DataFrame, radius_scale: float
    ) -> DataFrame:
        """Like ``away``, but broadcast a small query set to avoid shuffling the candidates."""
        candidates_df = self._thinned_offers(home_df)
        probes_df = self._visits(queries_df, radius_scale)
        keys = self.keys
        search, schema = self._searcher(
            union_by_name([probes_df, candidates_df]).schema, [*keys, "_reach"]
        )
        list_aggs = (collect_list(name).alias(name) for name in ("_cell", "_reach"))
        grouped_probes_df = probes_df.groupBy(*keys, "features", "_radius").agg(
            *list_aggs
        )
        broadcast_probes = self.spark.sparkContext.broadcast(
            grouped_probes_df.toArrow().combine_chunks()
        )

        def search_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            all_queries = broadcast_probes.value.drop_columns(["_cell", "_reach"])
            cell_lists, relative_distances = (
                broadcast_probes.value[name].combine_chunks()
                for name in ("_cell", "_reach")
            )
            query_indices = cell_lists.value_parent_indices()
            probe_cell_ids = cell_lists.flatten().to_numpy()
            for batch in batches:
                batch_cell_ids = batch["_cell"].to_numpy()
                for cell_id in np.unique(batch_cell_ids):
                    probe_indices = np.flatnonzero(probe_cell_ids == cell_id)
                    queries = all_queries.take(query_indices.take(probe_indices))
                    queries = queries.append_column(
                        "_reach", relative_distances.flatten().take(probe_indices)
                    )
                    yield from search(
                        queries, pa.table(batch.filter(batch_cell_ids == cell_id))
                    ).to_batches()

        return candidates_df.mapInArrow(search_batches, schema)

    def without_itself(
        self, matches_df: DataFrame, columns: Sequence[str]
    ) -> DataFrame:
        """Select ``columns`` and ``neighbours``: each row's matches, excluding the row itself."""
        is_self_match = " AND ".join(
            f"other.{quoted(key)} = {quoted(key)}" for key in self.keys
        )
        neighbours_expr = f"slice(filter(_found, other -> NOT ({is_self_match})), 1, {self.wanted - 1}) AS neighbours"
        return matches_df.selectExpr(*map(quoted, columns), neighbours_expr)

    def merge(self, home_df: DataFrame, probe_matches_df: DataFrame) -> DataFrame:
        """Merge home-cell and probe matches, keeping the nearest. Each cell contributes only a few."""
        extra_df = probe_matches_df.groupBy(*self.keys).agg(
            expr("flatten(collect_list(_found)) AS _extra")
        )
        sorted_matches = "sort_array(concat(_found, coalesce(_extra, array())))"
        joined_df = home_df.join(extra_df.hint("merge"), self.keys, "left")
        return joined_df.withColumn(
            "_found", expr(f"slice({sorted_matches}, 1, {self.wanted})")
        )

    def reach_for(self, home_df: DataFrame, recall: float) -> float:
        """Estimate the fraction of the radius needed for ``recall`` from an exact search on a sample."""
        sample_df = home_df.where(self._sampled(TRIAL_ROWS / self.rows))
        matches_df = self.scan(sample_df, home_df, 1.0).unionByName(
            sample_df.selectExpr(*map(quoted, self.keys), "0D AS _reach", "_found")
        )
        window_spec = f"PARTITION BY {self.key_list} ORDER BY _distance, _reach"
        neighbours_df = (
            matches_df.selectExpr("*", "explode(_found.distance) AS _distance")
            .selectExpr("_reach", f"row_number() OVER ({window_spec}) AS _rank")
            .where(f"_rank BETWEEN 2 AND {self.wanted}")
        )
        radius_scale = neighbours_df.selectExpr(
            f"coalesce(percentile(_reach, {recall}), 1D)"
        ).first()[0]
        logger.info(
            "A recall of %.2f takes %.2f of each search radius", recall, radius_scale
        )
        return radius_scale

    def _cut_space(self, points_df: DataFrame) -> Broadcast | None:
        """Build the tree in rounds; in each, one task per cell splits it using a small sample."""
        tree_cls, num_features = self.kind, self.width
        min_leaf_size = self.wanted
        max_leaf_size = max(_SAMPLES_PER_CELL, 4 * self.wanted)

        def split_cell(key: tuple, sample: pa.Table) -> pa.Table:
            vectors = to_matrix(sample["features"], num_features)
            subtree = tree_cls.grow(
                vectors[np.lexsort(vectors.T)], max_leaf_size, min_leaf_size
            )
            return pa.table(
                {"cell": [key[0].as_py()], "nodes": [pickle.dumps(astuple(subtree))]}
            )

        num_rounds = math.ceil(math.log(max(self.cell_goal, 1), _CELLS_PER_SPLIT))
        tree = tree_cls.grow(np.empty((0, num_features)), max_leaf_size, min_leaf_size)
        broadcast_tree = None
        for round_number in range(1, num_rounds + 1):
            sample_rows = self.cell_goal ** (round_number / num_rounds) * max_leaf_size
            sample_df = points_df.where(self._sampled(sample_rows / self.rows)).select(
                "features"
            )
            # Later samples grow with the table, so deduplicate: equal vectors all go to one task.
            sample_df = sample_df if round_number == 1 else sample_df.distinct()
            by_cell = sample_df.withColumn(
                "_cell", self._cell_in(broadcast_tree)
            ).groupBy("_cell")
            subtrees = sorted(
                by_cell.applyInArrow(split_cell, "cell long, nodes binary").collect()
            )
            tree = tree.graft(
                {cell_id: tree_cls(*pickle.loads(nodes)) for cell_id, nodes in subtrees}
            )
            bounds = [tree.extent()] if tree_cls is SplitTree else []
            broadcast_tree = self.spark.sparkContext.broadcast((astuple(tree), bounds))
        return broadcast_tree

    def _cell_in(self, broadcast_tree: Broadcast | None) -> Column:
        tree_cls, num_features = self.kind, self.width

        def assign_cells(vectors: pa.Array) -> pa.Array:
            nodes, _ = broadcast_tree.value
            return pa.array(tree_cls(*nodes).cell_of(to_matrix(vectors, num_features)))

        return (
            expr("0L")
            if broadcast_tree is None
            else arrow_udf(assign_cells, "long")("features")
        )

    def _visits(self, home_df: DataFrame, radius_scale: float) -> DataFrame:
        """Return one probe per point and other ``_cell`` in range; ``_reach`` is distance / radius."""
        tree_cls = self.kind
        broadcast_tree = self.tree
        num_features = self.width

        @arrow_udf("array<struct<cell: long, away: double>>")
        def find_cells_in_radius(vectors: pa.Array, radius: pa.Array) -> pa.Array:
            nodes, bounds = broadcast_tree.value
            points = to_matrix(vectors, num_features)
            row_indices, cell_ids, distances = tree_cls(*nodes).cells_within(
                points, radius.to_numpy(), *bounds
            )
            order = np.argsort(row_indices, kind="stable")
            return to_list_array(
                row_indices[order],
                len(vectors),
                {"cell": cell_ids[order], "away": distances[order]},
            )

        query_columns = [*map(quoted, self.keys), "features"]
        radius_expr = f"coalesce(get(_found, {self.wanted - 1}).distance, double('inf')) AS _radius"
        scaled_radius = expr(f"nanvl(_radius * {radius_scale}D, _radius)")
        relative_distance_expr = "coalesce(try_divide(away, _radius), 0D) AS _reach"
        return (
            home_df.selectExpr(*query_columns, radius_expr, "_cell")
            .select("*", inline_outer(find_cells_in_radius("features", scaled_radius)))
            .where("cell != _cell")
            .selectExpr(
                *query_columns, "_radius", "cell AS _cell", relative_distance_expr
            )
        )

    def _offers(self, assigned_df: DataFrame) -> DataFrame:
        required_columns = dict.fromkeys(["_cell", "features", *self.reported])
        return assigned_df.selectExpr(
            *map(quoted, required_columns), "true AS _offered"
        )

    def _thinned_offers(self, home_df: DataFrame) -> DataFrame:
        candidates_df = self._offers(home_df)
        return (
            candidates_df.where(f"NOT {self._in_crowd()}").union(self._first_copies)
            if self.crowded
            else candidates_df
        )

    @cached_property
    def _first_copies(self) -> DataFrame:
        """The candidates in skewed cells, excluding duplicates that can never rank among the nearest."""
        row_number_expr = f"row_number() OVER (PARTITION BY features ORDER BY {self.key_list}) AS _copy"
        numbered_df = (
            self._offers(self.placed)
            .where(self._in_crowd())
            .selectExpr("*", row_number_expr)
        )
        return checkpoint(numbered_df.where(f"_copy <= {self.wanted}").drop("_copy"))

    def _in_crowd(self) -> str:
        return (
            f"_cell IN ({', '.join(map(str, self.crowded))})"
            if self.crowded
            else "false"
        )

    def _busy_cells(
        self, assigned_df: DataFrame, radius_scale: float | None = None
    ) -> dict[int, int]:
        """Estimate tasks per skewed cell, for home-cell queries or, given ``radius_scale``, probes.

        The estimate comes from a sample. It only affects load balancing, never the result.
        """
        queries_per_task = _SEARCHES_PER_ROW * self.cell_rows
        if self.rows <= queries_per_task:
            return {}
        fraction = min(_SAMPLES_PER_CELL / self.cell_rows, 1)
        sample_df = assigned_df.where(self._sampled(fraction))
        queries_df = (
            sample_df if radius_scale is None else self._visits(sample_df, radius_scale)
        )
        task_count = expr(f"ceil(count(1) / {queries_per_task * fraction}D) AS tasks")
        return dict(
            queries_df.groupBy("_cell").agg(task_count).where("tasks > 1").collect()
        )

    def _to_one_task(
        self, queries_df: DataFrame, tasks_per_cell: dict[int, int]
    ) -> DataFrame:
        return self._with_task(
            queries_df, tasks_per_cell, f"int(pmod(xxhash64({self.key_list}), _tasks))"
        )

    def _to_all_tasks(
        self, candidates_df: DataFrame, tasks_per_cell: dict[int, int]
    ) -> DataFrame:
        return self._with_task(
            candidates_df, tasks_per_cell, "explode(sequence(0, _tasks - 1))"
        )

    def _with_task(
        self, df: DataFrame, tasks_per_cell: dict[int, int], salt_expr: str
    ) -> DataFrame:
        if not tasks_per_cell:
            return df.selectExpr("*", "0 AS _task")
        task_counts_df = create_local_dataframe(
            self.spark, tasks_per_cell.items(), "_cell long, _tasks int"
        )
        joined_df = df.join(broadcast(task_counts_df), "_cell", "left").fillna(
            {"_tasks": 1}
        )
        return joined_df.selectExpr("*", f"{salt_expr} AS _task").drop("_tasks")

    def _search_cells(
        self, search_df: DataFrame, passthrough_columns: list[str]
    ) -> DataFrame:
        """Group rows by cell and task, and return the query rows with their matches in ``_found``."""
        search, schema = self._searcher(search_df.schema, passthrough_columns)

        def search_cell(cell: pa.Table) -> pa.Table:
            return search(
                cell.filter(cell["_radius"].is_valid()), cell.filter(cell["_offered"])
            )

        # An explicit partition count stops AQE from coalescing small but compute-heavy partitions.
        num_cores = self.spark.sparkContext.defaultParallelism
        num_partitions = min(
            3 * self.cell_goal, max(8 * num_cores, self.cell_goal / 16)
        )
        repartitioned_df = search_df.repartition(
            max(int(num_partitions), 1), "_cell", "_task"
        )
        return repartitioned_df.groupBy("_cell", "_task").applyInArrow(
            search_cell, schema
        )

    def _searcher(
        self, input_schema: StructType, passthrough_columns: list[str]
    ) -> tuple[Callable, StructType]:
        """Return the executor-side function that matches queries to candidates, and its output schema."""
        num_features = self.width
        num_nearest = self.wanted
        keys = self.keys
        neighbour_columns = self.reported
        match_fields = [
            StructField("distance", DoubleType()),
            *(input_schema[c] for c in neighbour_columns),
        ]
        schema = StructType([input_schema[name] for name in passthrough_columns])
        schema = schema.add("_found", ArrayType(StructType(match_fields))).toNullable()
        arrow_schema = to_arrow_schema(schema)

        def search(queries: pa.Table, candidates: pa.Table) -> pa.Table:
            if not queries.num_rows or not candidates.num_rows:
                return arrow_schema.empty_table()
            candidates = candidates.sort_by([(key, "ascending") for key in keys])
            query_indices, candidate_indices, distances = nearest(
                to_matrix(queries["features"], num_features),
                queries["_radius"].to_numpy(),
                to_matrix(candidates["features"], num_features),
                num_nearest,
            )
            fields = {
                name: candidates[name].take(candidate_indices).combine_chunks()
                for name in neighbour_columns
            }
            matches = to_list_array(
                query_indices, queries.num_rows, {"distance": distances, **fields}
            )
            results = queries.select(passthrough_columns).append_column(
                "_found", matches
            )
            return results.take(np.unique(query_indices)).cast(arrow_schema)

        return search, schema

    def _sampled(self, fraction: float) -> str:
        """Return a SQL predicate that deterministically samples about ``fraction`` of the rows."""
        key_hash = f"shiftrightunsigned(xxhash64('cells', {self.key_list}), 11)"
        return f"{key_hash} < {math.ceil(min(fraction, 1) * 2**53)}"
