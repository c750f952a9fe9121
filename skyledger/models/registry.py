"""Model registry that stores each version's parameters and evaluation metrics in a warehouse."""

import logging
from dataclasses import asdict, dataclass

from skyledger.storage.files import Journal
from skyledger.storage.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ModelCard:
    """A model's inference parameters and evaluation metrics. Both must be JSON-serialisable."""

    parameters: dict
    quality: dict


def save_card(warehouse: Warehouse, name: str, card: ModelCard) -> None:
    """Save a new version of a model, retaining earlier versions."""
    journal = Journal(warehouse.spark, warehouse.model_path(name))
    journal.write(journal.latest()[0] + 1, asdict(card))
    log.info("saved model %s with quality %s", name, card.quality)


def load_card(warehouse: Warehouse, name: str) -> ModelCard:
    """Return the latest version of a model."""
    version, document = Journal(warehouse.spark, warehouse.model_path(name)).latest()
    if version == 0:
        raise LookupError(f"no model {name} has been saved in {warehouse.root}")
    return ModelCard(**document)
