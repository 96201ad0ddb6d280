"""Key driver analysis of passenger satisfaction, overall and per cohort, on Apache Spark.

The API exported here works on any table with a binary label. The passenger survey jobs are in
``cabinpulse.plans`` and ``cabinpulse.streaming``, and are registered in ``cabinpulse.jobs``.
"""

from cabinpulse.functions.sampling import in_training
from cabinpulse.functions.text import binary_label
from cabinpulse.operators.bundles import ModelBundle
from cabinpulse.operators.cohorts import Cohorts
from cabinpulse.operators.experiment import Experiment
from cabinpulse.operators.models import LOGREG, SVM, Models, ModelSpec
from cabinpulse.operators.training import Trainer, fit_models
from cabinpulse.operators.vocabulary import Vocabulary
from cabinpulse.sources.releases import Releases

__all__ = [
    "LOGREG",
    "SVM",
    "Cohorts",
    "Experiment",
    "ModelBundle",
    "ModelSpec",
    "Models",
    "Releases",
    "Trainer",
    "Vocabulary",
    "binary_label",
    "fit_models",
    "in_training",
]
