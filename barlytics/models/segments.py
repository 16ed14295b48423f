"""Cluster symbols into segments by liquidity, volatility and price level."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlytics.functions.bars import as_double, move, has_valid_prices, has_valid_volume
from barlytics.operators.cleaning import get_latest_daily_bars
from barlytics.sinks.table import Store, TableSpec

SEGMENT_FEATURES = ("liquidity", "volatility", "price_level")

SEGMENT_CENTRES = TableSpec(
    "segment_centres",
    "segment int, trait string, mean double, deviation double, centre double",
    ("segment", "trait"),
)


def extract_symbol_features(daily_feed: DataFrame, min_days: int = 5) -> DataFrame:
    """Compute the mean log volume, mean absolute move and mean log close for each symbol."""
    return (
        get_latest_daily_bars(
            daily_feed, has_valid_prices("open", "close") & has_valid_volume()
        )
        .groupBy("symbol")
        .agg(
            F.count("*").alias("days"),
            F.avg(F.log1p("volume")).alias("liquidity"),
            F.avg(F.abs(move())).alias("volatility"),
            F.avg(F.log(as_double("close"))).alias("price_level"),
        )
        .filter(F.col("days") >= min_days)
        .drop("days")
    )


@dataclass(frozen=True)
class SegmentModel:
    """Feature standardization parameters and the cluster centres in standardized units.

    A standard deviation of 0 marks a constant feature.
    """

    means: Sequence[float]
    deviations: Sequence[float]
    centres: Sequence[Sequence[float]]

    @classmethod
    def fit(cls, features: DataFrame, num_segments: int = 3) -> SegmentModel:
        """Fit k-means, falling back to liquidity quantile bands if their squared error is lower."""
        count, means, stddevs = features.agg(
            F.count("*"),
            F.array(*[F.zeroifnull(F.avg(name)) for name in SEGMENT_FEATURES]),
            F.array(*[F.zeroifnull(F.stddev_pop(name)) for name in SEGMENT_FEATURES]),
        ).first()
        stddevs = [stddev if stddev > 1e-12 else 0.0 for stddev in stddevs]
        base_model = cls(means, stddevs, [[0.0] * len(SEGMENT_FEATURES)])
        if count < 2:
            return base_model
        vectors = features.select(
            array_to_vector(F.array(*base_model._point())).alias("features")
        )
        kmeans_centres = (
            KMeans(k=num_segments, seed=0, tol=0.01).fit(vectors).clusterCenters()
        )
        band_centres = base_model._band_centres(features, num_segments)
        candidate_centres = [
            [centre.tolist() for centre in kmeans_centres],
            band_centres,
        ]
        candidates = [
            replace(base_model, centres=sorted(centres))
            for centres in candidate_centres
        ]
        costs = features.agg(
            *[F.sum(F.array_min(model._distances())) for model in candidates]
        ).first()
        return candidates[costs.index(min(costs))]

    def save(self, store: Store) -> None:
        rows = [
            (segment, feature, self.means[i], self.deviations[i], centre[i])
            for segment, centre in enumerate(self.centres)
            for i, feature in enumerate(SEGMENT_FEATURES)
        ]
        table = store.table(SEGMENT_CENTRES)
        table.replace(store.spark.createDataFrame(rows, SEGMENT_CENTRES.columns))

    @classmethod
    def load(cls, store: Store) -> SegmentModel:
        rows = store.table(SEGMENT_CENTRES).read().collect()
        params = {(row.segment, row.trait): row for row in rows}
        segments = range(len(params) // len(SEGMENT_FEATURES))
        return cls(
            [params[0, feature].mean for feature in SEGMENT_FEATURES],
            [params[0, feature].deviation for feature in SEGMENT_FEATURES],
            [
                [params[segment, feature].centre for feature in SEGMENT_FEATURES]
                for segment in segments
            ],
        )

    def assign(self, features: DataFrame) -> DataFrame:
        """Add the ``segment`` whose centre is nearest. Segment 0 is the least liquid."""
        distances = self._distances()
        nearest = F.array_position(distances, F.array_min(distances)) - 1
        return features.withColumn("segment", nearest.cast("int"))

    def _band_centres(self, features: DataFrame, num_bands: int) -> list[list[float]]:
        quantiles = features.approxQuantile(
            "liquidity", [n / num_bands for n in range(1, num_bands)], 1e-4
        )
        by_band = features.groupBy(
            *[F.col("liquidity") > quantile for quantile in quantiles]
        )
        centres = by_band.agg(F.array(*map(F.avg, self._point())).alias("centre"))
        return [row.centre for row in centres.collect()]

    def _distances(self) -> Column:
        """Return an array of the squared Euclidean distances to each centre."""
        point = self._point()
        return F.array(
            *[
                sum((value - coord) ** 2 for value, coord in zip(point, centre))
                for centre in self.centres
            ]
        )

    def _point(self) -> list[Column]:
        return [
            (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
            for name, mean, stddev in zip(SEGMENT_FEATURES, self.means, self.deviations)
        ]
