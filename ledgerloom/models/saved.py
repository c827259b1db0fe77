"""Persist fitted models as JSON so that later snapshots can be scored without retraining."""

from dataclasses import asdict, dataclass
from typing import Generic, TypeVar

from pyspark.sql import SparkSession

from ledgerloom.models.logistic import LogisticModel
from ledgerloom.models.scaling import Scaling
from ledgerloom.models.segments import SegmentModel
from ledgerloom.store.folders import CommitFolders

Model = TypeVar("Model", LogisticModel, SegmentModel)


@dataclass(frozen=True)
class SavedModel(Generic[Model]):
    """A fitted model and the ``FeatureOptions.definition`` of its training features."""

    model: Model
    definition: dict

    def objection_to(self, definition: dict | None) -> str | None:
        """Return why ``definition`` is incompatible with the model, or None if it is compatible."""
        if definition is None:
            return "it does not say how its features were built"
        differences = [
            f"{name} is {definition.get(name)} but was {self.definition.get(name)} in training"
            for name in sorted(definition | self.definition)
            if definition.get(name) != self.definition.get(name)
        ]
        return "; ".join(differences) or None


def save_model(spark: SparkSession, saved_model: SavedModel, root: str) -> None:
    """Save the model as the latest version under ``root``, keeping earlier versions."""
    commits = CommitFolders(spark, root)
    with commits.new() as commit:
        commits.files.write_json(f"{commit.folder}/model.json", asdict(saved_model))


def load_model(
    spark: SparkSession, model_class: type[Model], root: str
) -> SavedModel[Model]:
    """Load the latest model version under ``root``."""
    commits = CommitFolders(spark, root)
    payload = commits.files.read_json(f"{commits.newest().folder}/model.json")
    fields = payload["model"]
    return SavedModel(
        model_class(Scaling(**fields.pop("scaling")), **fields), payload["definition"]
    )
