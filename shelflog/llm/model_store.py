"""Save and load trained models so that scores are comparable across crawls.

A model is stored as a single batch of a `Table`, at any path Spark can write to. Saves are atomic,
including when they overwrite an existing model at the same path.
"""

from io import BytesIO

import numpy as np
import pandas as pd
from pyspark.sql import SparkSession

from shelflog.llm.boosting import Forest
from shelflog.llm.language_model import LanguageModel, Vocabulary
from shelflog.llm.quality import FEATURES
from shelflog.llm.window_network import WindowNetwork
from shelflog.sources import filesystem
from shelflog.sources.output import Table

_FEATURE_NAMES = [
    f"{numerator}/{denominator}" for numerator, denominator, _ in FEATURES
]


def has_model(spark: SparkSession, path: str) -> bool:
    return bool(Table(spark, path).batches())


def save_quality_model(spark: SparkSession, model: Forest, path: str) -> None:
    with Table(spark, path).attempt(
        kind="quality", features=_FEATURE_NAMES
    ) as model_dir:
        _write_arrays(spark, model_dir, **vars(model))


def load_quality_model(spark: SparkSession, path: str) -> Forest:
    """Load a quality model, rejecting it if its features differ from the current `FEATURES`."""
    arrays = _read_arrays(
        spark, _resolve_model_dir(spark, path, kind="quality", features=_FEATURE_NAMES)
    )
    return Forest(
        depth=int(arrays.pop("depth")), base=float(arrays.pop("base")), **arrays
    )


def save_language_model(spark: SparkSession, model: LanguageModel, path: str) -> None:
    """Save a language model.

    The word counts grow with the corpus, so the executors write them as Parquet.
    """
    vocabulary = {
        "keys": model.vocabulary.keys.to_numpy(),
        "counts": model.vocabulary.counts,
    }
    with Table(spark, path).attempt(kind="language") as model_dir:
        model.word_counts.write.parquet(f"{model_dir}/word_counts")
        _write_arrays(spark, model_dir, **vocabulary, **vars(model.network))


def load_language_model(spark: SparkSession, path: str) -> LanguageModel:
    model_dir = _resolve_model_dir(spark, path, kind="language")
    arrays = _read_arrays(spark, model_dir)
    vocabulary = Vocabulary(pd.Index(arrays.pop("keys")), arrays.pop("counts"))
    word_counts = spark.read.parquet(f"{model_dir}/word_counts")
    return LanguageModel(vocabulary, WindowNetwork(**arrays), word_counts)


def _resolve_model_dir(spark: SparkSession, path: str, **metadata) -> str:
    """Return the directory of the model at ``path``, checking it was saved with ``metadata``."""
    table = Table(spark, path)
    if not (saved_metadata := table.notes()):
        raise FileNotFoundError(f"no finished model in {path}")
    if saved_metadata != {0: metadata}:
        raise ValueError(
            f"{path} holds no {metadata['kind']} model that this version can use"
        )
    return table.batches()[0]


def _write_arrays(spark: SparkSession, model_dir: str, **arrays: np.ndarray) -> None:
    buffer = BytesIO()
    np.savez(buffer, **arrays)
    filesystem.write_bytes(spark, f"{model_dir}/arrays.npz", buffer.getvalue())


def _read_arrays(spark: SparkSession, model_dir: str) -> dict[str, np.ndarray]:
    return dict(
        np.load(BytesIO(filesystem.read_bytes(spark, f"{model_dir}/arrays.npz")))
    )
