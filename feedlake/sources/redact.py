"""Removing feed API keys from stored request parameters."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Request parameter names that carry a feed API key.
SECRET_KEYS = ("apiKeyNm", "auth", "serviceKey", "apiKey")
MASK = "***"


def redact_params(query_params: Column) -> Column:
    """Compact JSON of the parameters with secret values replaced by '***'; NULL if
    the text is not a JSON object."""
    m = F.try_parse_json(query_params).try_cast("map<string,variant>")
    secret = F.array(*[F.lit(k) for k in SECRET_KEYS])
    masked = F.transform_values(m, lambda k, v: F.when(F.array_contains(secret, k), F.lit(MASK).cast("variant"))
                                .otherwise(v))
    return F.to_json(F.to_variant_object(masked))
