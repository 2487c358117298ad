"""Default settings for the corpus jobs."""

import logging
import os

from pyspark.sql import SparkSession

PSEUDONYM_SECRET_CONF = "spark.starmill.pseudonym.secret"
TOKENIZER_NAME = "word_bpe_49k.json"
# (number of folds, fold held out from training) for each classifier.
QUALITY_HOLDOUT = (4, 2)
TOXICITY_HOLDOUT = (5, 0)

_INSECURE_DEFAULT_KEY = "starmill trial key"

log = logging.getLogger(__name__)


def get_pseudonym_key(spark: SparkSession) -> str:
    """Return the key set in `PSEUDONYM_SECRET_CONF`, or warn and fall back to a public key meant only for testing."""
    key = spark.conf.get(PSEUDONYM_SECRET_CONF, None)
    if not key:
        log.warning(
            "%s is not set, so anyone can reverse these pseudonyms.",
            PSEUDONYM_SECRET_CONF,
        )
    return key or _INSECURE_DEFAULT_KEY


def get_default_tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_NAME)
