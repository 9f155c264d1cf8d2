"""Gradient-boosted tree classifiers for binary labels. Any number of models can share the same passes over the data.

Features are binned once. In each pass Spark aggregates the gradient histograms of all fits, and splits are chosen from
these aggregates alone. Large histograms stay on the executors, and the driver receives only the splits. Per-row margins
are checkpointed periodically, so a pass applies only the latest trees and no tree is ever recomputed.

A narrow tree (at most two features) is built entirely from one joint histogram, regardless of its depth. Narrow trees
are also applied all at once, using lookup tables, so their margins need no checkpointing.

A wide tree (three or more features) takes one pass per level. Its rounds are therefore pipelined: while one round grows
its last level, the next grows its second-to-last, and so on, so that every pass completes a round. As a result, the
upper splits use gradients that are a few rounds stale, while the deepest splits and the leaf values use current ones.
"""

import json
import logging
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import cached_property, partial
from itertools import chain
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, expr, lit, zeroifnull

from mastlens.functions.draws import DEFAULT_SEED
from mastlens.operators.binning import Binning, feature_array
from mastlens.operators.blocks import Block, BlockDataset, Sums
from mastlens.operators.rank_sums import SeriesKey, compute_exact_aucs
from mastlens.operators.tiles import as_matrix
from mastlens.operators.trees import (
    LeafMasks,
    TreeLevel,
    PairCells,
    PairTables,
    GrowingTrees,
    TreeEnsemble,
    to_fixed_point,
    quantize,
)
from mastlens.runtime import checkpoint, create_local_df
from mastlens.sources import files
from mastlens.sources.journal import Journal

log = logging.getLogger(__name__)

# Maximum passes per checkpoint interval ("stretch"), after which new rounds are evaluated and margins checkpointed.
_PASSES_PER_STRETCH = 16
# Bounds on rows per task: smaller tasks don't justify the cost of sending their histograms, larger ones are stragglers.
_LEAST_ROWS_PER_TASK = 2_000
_MOST_ROWS_PER_TASK = 2_000_000
# Each block builds its own histograms, so several Arrow batches are combined per block to amortise the cost.
_BATCHES_PER_BLOCK = 5
# If the histograms of all tasks fit in this many bytes, splits are chosen on the driver, which saves a stage per pass.
_MOST_BYTES_TO_DRIVER = 1 << 20
# Minimum row count at which aggregating rows with identical bins can be worth the shuffle.
_LEAST_ROWS_TO_POOL = 200_000
_MODEL_FILE = "classifier.json"

EnsembleTerm = TreeEnsemble | PairTables | LeafMasks


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters for gradient boosting.

    Training stops early, before ``max_trees``, if the holdout AUC has not improved for ``patience`` consecutive rounds.
    The classifier keeps the trees up to the best round.
    """

    learning_rate: float
    max_depth: int
    max_trees: int = 100
    patience: int = 10
    # Minimum gain required to split a node, often called gamma.
    min_gain: float = 0.0
    # Minimum sum of hessians, p * (1 - p), in a leaf. A leaf therefore has at least four times this many rows.
    min_child_weight: float = 1.0
    # L2 regularisation on leaf values.
    l2: float = 1.0
    # Fractions of the rows and features sampled for each tree.
    row_share: float = 1.0
    feature_share: float = 1.0
    # All trees in a round start from the same margins. Keep trees_per_round * learning_rate well below 1.
    trees_per_round: int = 1
    # If disabled, trees with three or more features also split on current gradients, at the cost of one pass per level.
    overlap_rounds: bool = True
    seed: int = DEFAULT_SEED

    def __post_init__(self):
        if (
            min(self.max_depth, self.patience, self.trees_per_round) < 1
            or self.max_trees < self.trees_per_round
        ):
            raise ValueError(
                "Depth, patience and trees per round must be 1 or more, and a round must fit max_trees."
            )
        if not (
            0 < self.row_share <= 1 and 0 < self.feature_share <= 1 and self.l2 > 0
        ):
            raise ValueError("Shares must be above 0 and at most 1, and l2 above 0.")

    @property
    def max_rounds(self) -> int:
        """The maximum number of boosting rounds allowed by ``max_trees``."""
        return self.max_trees // self.trees_per_round


class RoundMetrics(NamedTuple):
    """Exact AUC of the ensemble after a boosting round. ``train_auc`` is ``None`` unless requested."""

    train_auc: float | None
    holdout_auc: float


@dataclass(frozen=True, eq=False)
class Classifier:
    """A trained model and its training metadata. If trained on no rows, it has no trees and predicts 0.5.

    ``rounds`` is truncated at the best round, while ``curve`` also covers the later rounds that did not improve. The
    curve is empty if the training or holdout set is missing a class. ``source`` is the caller's description of the data.
    """

    binning: Binning
    settings: BoostingParams
    rounds: tuple[TreeEnsemble, ...]
    curve: tuple[RoundMetrics, ...]
    train_rows: int
    holdout_rows: int
    source: str = ""

    @property
    def tree_count(self) -> int:
        """The number of trees used for prediction."""
        return len(self.rounds) * self.settings.trees_per_round

    @property
    def is_narrow(self) -> bool:
        """Whether each tree uses at most two features."""
        return len(self.binning.features) * self.settings.feature_share <= 2

    def terms(self) -> Sequence[EnsembleTerm]:
        """Return the rounds in the representation that is fastest to evaluate with ``predict_margins``."""
        if self.is_narrow:
            return [PairTables.total(map(PairTables.of, self.rounds))]
        if self.tree_count > 1 and LeafMasks.suit(
            self.settings.max_depth, len(self.binning.features)
        ):
            return [LeafMasks.of(self.rounds, len(self.binning.features))]
        return self.rounds

    def limited_to(self, max_trees: int) -> Self:
        """Return the classifier that training with a lower ``max_trees`` would have produced."""
        settings = replace(self.settings, max_trees=max_trees)
        curve = self.curve[: settings.max_rounds]
        best_round = (
            1 + int(np.argmax([metrics.holdout_auc for metrics in curve]))
            if curve
            else settings.max_rounds
        )
        return replace(
            self, settings=settings, rounds=self.rounds[:best_round], curve=curve
        )

    def score(self, rows: DataFrame, name: str) -> DataFrame:
        """Add the predicted probability of label 1 as the column ``name``."""
        binning, terms = self.binning, self.terms()

        @arrow_udf("double")
        def predict_proba(values: pa.Array) -> pa.Array:
            return pa.array(
                _probabilities(
                    predict_margins(terms, PairCells(binning.apply(as_matrix(values))))
                )
            )

        # The UDF is deterministic, but marking it nondeterministic stops Catalyst from re-evaluating it per reference.
        return rows.withColumn(
            name, predict_proba.asNondeterministic()(feature_array(binning.features))
        )

    def learning_curve(self, spark: SparkSession) -> DataFrame:
        """Return the training and holdout sizes and AUCs per round, flagging the best round, which is used to predict."""
        return create_local_df(
            spark,
            [
                (
                    round_no,
                    self.train_rows,
                    self.holdout_rows,
                    *metrics,
                    round_no == len(self.rounds),
                )
                for round_no, metrics in enumerate(self.curve, 1)
            ],
            """round_no int, train_rows bigint, holdout_rows bigint,
            train_auc double, holdout_auc double, is_best boolean""",
        )

    def split_counts(self) -> dict[str, int]:
        """Return the number of splits on each feature."""
        split_features = [
            feature
            for trees in self.rounds
            for level in trees.levels
            for feature in level.feature[level.is_split]
        ]
        return {
            name: split_features.count(index)
            for index, name in enumerate(self.binning.features)
        }

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the trees, features, hyperparameters and learning curve to a new folder as a single JSON file."""
        files.write_text(
            spark,
            f"{folder}/{_MODEL_FILE}",
            json.dumps(asdict(self), default=np.ndarray.tolist),
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self | None:
        """Load the classifier saved in ``folder``, or return ``None`` if there is none."""
        if not files.exists(spark, f"{folder}/{_MODEL_FILE}"):
            return None
        payload = json.loads(files.read_text(spark, f"{folder}/{_MODEL_FILE}"))
        features, edges = payload["binning"]
        parsed_fields = {
            "binning": Binning(tuple(features), tuple(map(tuple, edges))),
            "settings": BoostingParams(**payload["settings"]),
            "rounds": tuple(
                TreeEnsemble.from_lists(*trees) for trees in payload["rounds"]
            ),
            "curve": tuple(RoundMetrics(*metrics) for metrics in payload["curve"]),
        }
        return cls(**payload | parsed_fields)


class FitSpec(NamedTuple):
    """Specification of a classifier to train. The ``held_out`` fold is used only for early stopping."""

    settings: BoostingParams
    held_out: int = 1


@dataclass(frozen=True)
class TrainingDataset:
    """Training data that is preprocessed once and reused for any number of classifiers."""

    binning: Binning
    # The checkpointed rows, and the function that converts an Arrow batch of them to blocks.
    rows: DataFrame
    convert: Callable[[pa.RecordBatch], Iterator[Block]]
    row_count: int
    # Total weight per (fold, label).
    weights: dict[tuple[int, bool], float]
    # Order-independent checksum of the examples.
    checksum: int

    @classmethod
    def prepare(
        cls,
        rows: DataFrame,
        features: Sequence[str],
        label: str,
        fold: Column,
        weight_col: str | None = None,
    ) -> Self:
        """Checkpoint the examples and fit the feature bins.

        ``fold`` assigns each row to one of a few folds; a boolean column maps to fold 1 where true and 0 otherwise.
        Any label other than 1 is negative. Rows are weighted by ``weight_col`` and dropped unless it is positive.
        """
        examples = rows.select(
            feature_array(features).alias("values"),
            col(label).eqNullSafe(1).alias("label"),
            (col(weight_col) if weight_col else lit(1)).cast("double").alias("weight"),
            zeroifnull(fold.cast("int")).alias("fold"),
            F.hash(*rows.columns).alias("ticket"),
        )
        examples = checkpoint(examples.filter("weight > 0"))
        agg_exprs = (
            "count(*) AS rows",
            "sum(weight) AS weight",
            "sum(cast(xxhash64(*) AS decimal(38))) AS checksum",
        )
        class_stats = (
            examples.groupBy("fold", "label").agg(*map(expr, agg_exprs)).collect()
        )
        row_count = sum(stats.rows for stats in class_stats)
        binning = Binning.fit(examples, features, "values", "weight")
        weights = {(stats.fold, stats.label): stats.weight for stats in class_stats}
        checksum = sum(int(stats.checksum) for stats in class_stats)
        return cls(
            binning,
            examples,
            partial(_to_blocks, binning),
            row_count,
            weights,
            checksum,
        )

    @cached_property
    def blocks(self) -> BlockDataset:
        """The binned rows, repartitioned evenly on first access. Never built if training uses only aggregated rows."""
        return _pack_blocks(self.rows, self.row_count, self.convert)

    def fit(self, settings: BoostingParams, train_auc: bool = False) -> Classifier:
        """Train a single classifier, using fold 1 as the holdout set."""
        return self.fit_together([FitSpec(settings)], train_auc)[0]

    def fit_together(
        self,
        fits: Sequence[FitSpec],
        train_auc: bool = False,
        journal: Journal | None = None,
    ) -> list[Classifier]:
        """Train several classifiers in as many passes as the longest fit needs. Results match training each separately.

        If a fit's training or holdout set is missing a class, its AUC is undefined and it runs for ``patience`` rounds.

        If a ``journal`` is given, the trees are appended to it after every checkpoint interval. A later call with the
        same examples and fits restores the margins in one pass and returns the same classifiers as an uninterrupted run.
        """
        can_aggregate = self.row_count >= _LEAST_ROWS_TO_POOL and all(
            fit.settings.row_share == 1 for fit in fits
        )
        dataset = self._pooled() if can_aggregate else self
        runs = [_Run.begin(fit_id, fit, self) for fit_id, fit in enumerate(fits)]
        blocks = dataset.blocks
        if journal:
            journal = journal.about(
                f"{self.checksum}; {self.binning}; {list(fits)}; {train_auc}"
            )
            for fit_id, *progress in chain.from_iterable(journal.records()):
                runs[fit_id].replay(*progress)
        while active_runs := [run for run in runs if not run.is_done]:
            if wide_states := [
                run.order()
                for run in active_runs
                if run.unstored and run.tabulated is None
            ]:
                blocks = blocks.updated(partial(_with_margins, wide_states))
            for run in active_runs:
                run.begin_stretch()
            dataset._train_for_a_stretch(blocks, active_runs, train_auc)
            if journal:
                journal.append([(run.number, *run.stretch()) for run in active_runs])
        return [run.classifier() for run in runs]

    def _pooled(self) -> Self:
        """Aggregate examples with the same fold, label and bins into one example with their total weight.

        Without row sampling these examples are indistinguishable, so training yields the same trees with faster passes.
        """
        bin_batches = partial(_to_binned_rows, self.convert)
        binned_df = self.rows.mapInArrow(
            bin_batches, "fold int, label boolean, bins binary, weight double"
        )
        aggregated_df = checkpoint(
            binned_df.groupBy("fold", "label", "bins").agg(
                F.sum("weight").alias("weight")
            )
        )
        row_count = aggregated_df.count()
        log.info("Pooled %d examples into %d", self.row_count, row_count)
        return replace(
            self,
            rows=aggregated_df,
            convert=_pooled_rows_to_blocks,
            row_count=row_count,
        )

    def _train_for_a_stretch(
        self, blocks: BlockDataset, runs: Sequence["_Run"], train_auc: bool
    ) -> None:
        for _ in range(max(run.passes_wanted for run in runs)):
            if not (active_runs := [run for run in runs if run.plant()]):
                break
            histogram_fn = partial(
                _compute_histograms, [run.order() for run in active_runs]
            )
            split_fn = partial(
                _grow_all_fits,
                [(run.number, run.settings, run.growing) for run in active_runs],
            )
            total_bytes = blocks.tasks * sum(
                trees.histogram_bytes for run in active_runs for trees in run.growing
            )
            results = (
                blocks.total(histogram_fn, split_fn)
                if total_bytes > _MOST_BYTES_TO_DRIVER
                else split_fn(blocks.total(histogram_fn))
            )
            for run, result in zip(active_runs, results, strict=True):
                run.grow(*result)
        if runs_to_evaluate := [run for run in runs if run.has_auc and run.unstored]:
            score_fn = partial(
                _margins_by_round,
                [run.order(by_round=True) for run in runs_to_evaluate],
                train_auc,
            )
            aucs = compute_exact_aucs(blocks, self.row_count, score_fn)
            for run in runs_to_evaluate:
                run.record(aucs)


def rounds_until_stop(curve: Sequence[float], patience: int) -> int | None:
    """Return the round count at which ``patience`` consecutive rounds have not improved, or ``None`` if never reached."""
    best_index = 0
    for index, score in enumerate(curve):
        if score > curve[best_index]:
            best_index = index
        if index - best_index == patience:
            return index + 1
    return None


def predict_margins(rounds: Sequence[EnsembleTerm], cells: PairCells) -> np.ndarray:
    """Return the total contribution of ``rounds`` to the log-odds of each binned example."""
    return sum(
        (trees.look_up(cells) for trees in rounds), np.zeros(cells.bins.shape[1])
    )


class _FitTaskState(NamedTuple):
    """Per-fit state sent to tasks: the rounds not yet in the checkpointed margins, and the rounds in progress.

    For narrow trees, the lookup tables of the ``earlier`` rounds replace the checkpointed margins.
    """

    number: int
    held_out: int
    row_share: float
    earlier: PairTables | None
    unstored: Sequence[EnsembleTerm]
    growing: Sequence[GrowingTrees]

    def stored_margins(self, block: Block, cells: PairCells) -> np.ndarray | float:
        return (
            block["margins"].get(self.number, 0.0)
            if self.earlier is None
            else self.earlier.look_up(cells)
        )


@dataclass
class _Run:
    """Driver-side state of one fit. ``untrained`` holds the model metadata known before training starts."""

    number: int
    held_out: int
    untrained: Classifier
    has_auc: bool
    max_rounds: int
    rounds: list[TreeEnsemble] = field(default_factory=list)
    stored_rounds: int = 0
    # Lookup tables for narrow trees: the sum of all rounds, the sum before this interval, and one per round since.
    tabulated: PairTables | None = None
    tabulated_earlier: PairTables | None = None
    tabulated_since: list[PairTables] = field(default_factory=list)
    growing: list[GrowingTrees] = field(default_factory=list)
    curve: list[RoundMetrics] = field(default_factory=list)

    @classmethod
    def begin(cls, number: int, fit: FitSpec, dataset: TrainingDataset) -> Self:
        class_weights = np.zeros((2, 2))
        for (fold, label), weight in dataset.weights.items():
            class_weights[int(fold == fit.held_out), int(label)] += weight
        max_rounds = (
            fit.settings.max_rounds
            if class_weights.all()
            else min(fit.settings.max_rounds, fit.settings.patience)
        )
        untrained = Classifier(
            dataset.binning,
            fit.settings,
            (),
            (),
            *map(round, class_weights.sum(axis=1)),
        )
        max_rounds = max_rounds if class_weights[0].any() else 0
        tables = PairTables({}) if untrained.is_narrow else None
        return cls(
            number,
            fit.held_out,
            untrained,
            bool(class_weights.all()),
            max_rounds,
            tabulated=tables,
        )

    @property
    def settings(self) -> BoostingParams:
        return self.untrained.settings

    @property
    def unstored(self) -> list[TreeEnsemble]:
        return self.rounds[self.stored_rounds :]

    @property
    def last_round(self) -> int | None:
        return rounds_until_stop(
            [metrics.holdout_auc for metrics in self.curve], self.settings.patience
        )

    @property
    def is_done(self) -> bool:
        return len(self.rounds) == self.max_rounds or self.last_round is not None

    @property
    def passes_wanted(self) -> int:
        """Passes in the next interval. Once half its patience is used, a fit is evaluated as soon as it could stop."""
        aucs = [metrics.holdout_auc for metrics in self.curve]
        patience = self.settings.patience
        since_best = len(aucs) - 1 - int(np.argmax(aucs)) if aucs else 0
        return (
            min(patience - since_best, _PASSES_PER_STRETCH)
            if 2 * since_best >= patience
            else _PASSES_PER_STRETCH
        )

    def order(self, by_round: bool = False) -> _FitTaskState:
        if self.tabulated is None:
            margin_terms = None, (
                self.unstored
                if by_round
                else replace(self.untrained, rounds=tuple(self.unstored)).terms()
            )
        else:
            margin_terms = (
                (self.tabulated_earlier, self.tabulated_since)
                if by_round
                else (self.tabulated, [])
            )
        return _FitTaskState(
            self.number,
            self.held_out,
            self.settings.row_share,
            *margin_terms,
            self.growing,
        )

    def begin_stretch(self) -> None:
        self.stored_rounds, self.tabulated_earlier, self.tabulated_since = (
            len(self.rounds),
            self.tabulated,
            [],
        )

    def plant(self) -> bool:
        """Start the next round if one is due, and return whether any round is in progress."""
        settings = self.settings
        num_started = len(self.rounds) + len(self.growing)
        if num_started < self.max_rounds and (
            settings.overlap_rounds or not self.growing
        ):
            num_features = len(self.untrained.binning.features)
            rng = np.random.default_rng([settings.seed, num_started])
            self.growing.append(
                GrowingTrees.plant(
                    settings.trees_per_round, num_features, settings.feature_share, rng
                )
            )
        return bool(self.growing)

    def grow(self, rounds: list, in_progress: list) -> None:
        """Update the run with finished and in-progress rounds, both serialised as nested lists."""
        finished = [TreeEnsemble.from_lists(*trees) for trees in rounds]
        self.rounds += finished
        self.growing = [GrowingTrees.from_lists(*trees) for trees in in_progress]
        if self.tabulated is not None:
            tables = list(map(PairTables.of, finished))
            self.tabulated_since += tables
            self.tabulated = PairTables.total([self.tabulated, *tables])

    def record(self, aucs: dict[SeriesKey, float]) -> None:
        new_rounds = range(len(self.unstored))
        self.curve += [
            RoundMetrics(aucs.get((self.number, index, 0)), aucs[self.number, index, 1])
            for index in new_rounds
        ]

    def stretch(
        self,
    ) -> tuple[list[TreeEnsemble], list[GrowingTrees], list[RoundMetrics]]:
        """Return the finished rounds, in-progress rounds and metrics from the latest checkpoint interval."""
        return self.unstored, self.growing, self.curve[self.stored_rounds :]

    def replay(self, rounds: list, in_progress: list, curve: list) -> None:
        """Restore the output of ``stretch`` that an earlier run wrote to the journal as nested lists."""
        self.grow(rounds, in_progress)
        self.curve += [RoundMetrics(*metrics) for metrics in curve]

    def classifier(self) -> Classifier:
        full_model = replace(
            self.untrained,
            rounds=tuple(self.rounds),
            curve=tuple(self.curve[: self.last_round]),
        )
        best_model = full_model.limited_to(self.settings.max_trees)
        log.info(
            "Kept %d of %d rounds: %s",
            len(best_model.rounds),
            len(best_model.curve),
            self.settings,
        )
        return best_model


def _probabilities(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def _pack_blocks(
    rows: DataFrame,
    row_count: int,
    convert: Callable[[pa.RecordBatch], Iterator[Block]],
) -> BlockDataset:
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        2,
        min(parallelism, row_count // _LEAST_ROWS_PER_TASK),
        row_count // _MOST_ROWS_PER_TASK,
    )
    return BlockDataset.pack(
        rows.repartition(num_partitions), num_partitions, convert, _BATCHES_PER_BLOCK
    )


def _split_by_fold(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, Block]]:
    """Yield each fold's rows together with a partial block that has no ``bins`` or ``tickets`` (row hashes) yet."""
    folds = batch["fold"].to_numpy()
    for fold in np.unique(folds).tolist():
        rows = batch.filter(folds == fold)
        labels = rows["label"].to_numpy(zero_copy_only=False)
        yield rows, {
            "fold": fold,
            "labels": labels,
            "weights": rows["weight"].to_numpy(),
            "margins": {},
        }


def _to_blocks(binning: Binning, batch: pa.RecordBatch) -> Iterator[Block]:
    for rows, block in _split_by_fold(batch):
        row_hashes = rows["ticket"].to_numpy().view(np.uint32)
        yield block | {
            "bins": binning.apply(as_matrix(rows["values"])),
            "tickets": row_hashes,
        }


def _to_binned_rows(
    convert: Callable, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in chain.from_iterable(map(convert, batches)):
        num_features, num_rows = block["bins"].shape
        bins = pa.Array.from_buffers(
            pa.binary(num_features),
            num_rows,
            [None, pa.py_buffer(block["bins"].T.tobytes())],
        )
        columns = [
            np.full(num_rows, block["fold"], np.int32),
            block["labels"],
            bins.cast(pa.binary()),
            block["weights"],
        ]
        yield pa.record_batch(columns, ["fold", "label", "bins", "weight"])


def _pooled_rows_to_blocks(batch: pa.RecordBatch) -> Iterator[Block]:
    for rows, block in _split_by_fold(batch):
        bins = np.frombuffer(b"".join(rows["bins"].to_pylist()), np.uint8).reshape(
            len(rows), -1
        )
        yield block | {
            "bins": np.ascontiguousarray(bins.T),
            "tickets": np.zeros(len(rows), np.uint32),
        }


def _current_margins(
    state: _FitTaskState, block: Block, cells: PairCells
) -> np.ndarray:
    return state.stored_margins(block, cells) + predict_margins(state.unstored, cells)


def _with_margins(orders: Sequence[_FitTaskState], block: Block) -> Block:
    cells = PairCells(block["bins"])
    return block | {
        "margins": {
            state.number: _current_margins(state, block, cells) for state in orders
        }
    }


def _compute_histograms(orders: Sequence[_FitTaskState], block: Block) -> Sums:
    """Build log-loss gradient and hessian histograms for each in-progress round of the fits that train on ``block``."""
    sums = {}
    cells = PairCells(block["bins"])
    sampling_groups = defaultdict(list)
    for state in orders:
        if state.held_out != block["fold"]:
            probs = _probabilities(_current_margins(state, block, cells))
            grad_hess = (
                quantize(np.array([probs - block["labels"], probs * (1 - probs)]))
                * block["weights"]
            )
            histogram_args = block["bins"], block["tickets"], grad_hess, state.row_share
            for round_index, trees in enumerate(state.growing):
                key = state.number, round_index
                if trees.is_narrow:
                    sampling_key = (
                        state.row_share,
                        trees.salts.tobytes(),
                        trees.features.tobytes(),
                    )
                    sampling_groups[sampling_key].append((key, trees, grad_hess))
                else:
                    sums[*key, "totals"], sums[*key, "histograms"] = trees.measure(
                        *histogram_args
                    )
    # Fits that differ only in depth sample the same rows and features, so select them once per group.
    for (row_share, *_), members in sampling_groups.items():
        keys, (trees, *_), grad_hess = zip(*members)
        tables = trees.tabulate(
            block["bins"], block["tickets"], np.concatenate(grad_hess), row_share
        )
        sums |= {
            (*key, "tables"): fit_tables
            for key, fit_tables in zip(keys, np.split(tables, len(keys)))
        }
    return sums


def _grow_all_fits(
    fits: Sequence[tuple[int, BoostingParams, list[GrowingTrees]]], sums: Sums
) -> list[tuple[list, list]]:
    """Grow each fit, given as (fit ID, hyperparameters, rounds), and return its finished and in-progress rounds."""
    return [_grow_trees(*fit, sums) for fit in fits]


def _grow_trees(
    number: int, settings: BoostingParams, active_rounds: list[GrowingTrees], sums: Sums
) -> tuple[list, list]:
    """Grow each in-progress round of a fit by one level, or to full depth if its trees are narrow.

    Rounds are returned as nested lists because tasks only have copies of this library's classes and can't send
    instances of them back to the driver.
    """
    split_params = (settings.min_gain, settings.min_child_weight, settings.l2)
    finished = []
    in_progress = []
    for round_index, trees in enumerate(active_rounds):
        key = number, round_index
        if trees.is_narrow:
            while len(trees.levels) < settings.max_depth:
                trees, nodes = trees.split(
                    *trees.measure_tables(sums[*key, "tables"]), *split_params
                )
        else:
            trees, nodes = trees.split(
                sums[*key, "totals"], sums[*key, "histograms"], *split_params
            )
        if len(trees.levels) < settings.max_depth:
            in_progress.append(trees.to_lists())
        else:
            finished.append(
                trees.finished(nodes, settings.learning_rate, settings.l2).to_lists()
            )
    return finished, in_progress


def _margins_by_round(
    orders: Sequence[_FitTaskState], train_auc: bool, block: Block
) -> Iterator[tuple[SeriesKey, np.ndarray]]:
    """Yield the block's margins after each new round, keyed by (fit ID, round index, holdout flag)."""
    cells = PairCells(block["bins"])
    for state in orders:
        if (is_holdout := state.held_out == block["fold"]) or train_auc:
            margins = state.stored_margins(block, cells)
            for round_index, trees in enumerate(state.unstored):
                margins = margins + trees.look_up(cells)
                yield (state.number, round_index, int(is_holdout)), to_fixed_point(
                    margins
                )
