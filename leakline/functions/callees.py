"""Call names as policies see them, and remediation advice."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The built-in advice texts.
LOG_ADVICE = "Redact PII before logging"
ANALYTICS_ADVICE = "Anonymize before sending to analytics"
EXTERNAL_ADVICE = "Remove PII before sending to external sink"

# Keyword fallbacks, tested on the lower-cased call name in this order.
LOGGING_WORDS = ("log", "print", "write")
PYTHON_LOGGING_WORDS = ("debug", "info", "warn", "error")
ANALYTICS_WORDS = ("analytic", "track", "monitor")


def resolved_name(callee: Column) -> Column:
    """``f`` for ``f()``, ``o.m`` for ``o.m()``, ``m`` for ``a.b.m()`` or
    ``g().m()``, and the empty string for any other callee."""
    return F.concat_ws(".", callee["receiver"], callee["member"])


def resolved_names(callees: Column) -> Column:
    """``resolved_name`` over an array of callees."""
    return F.transform(callees, resolved_name)


def _contains_any(text: Column, words) -> Column:
    cond = F.lit(False)
    for word in words:
        cond = cond | text.contains(word)
    return cond


def fallback_advice(name: Column, lang: Column) -> Column:
    """Advice for a sink with no advice of its own.

    Logging words win, then analytics words; Python files also treat
    ``debug``, ``info``, ``warn`` and ``error`` as logging.
    """
    lower = F.lower(name)
    logging = _contains_any(lower, LOGGING_WORDS) | (
        (lang == "py") & _contains_any(lower, PYTHON_LOGGING_WORDS))
    return (F.when(logging, F.lit(LOG_ADVICE))
            .when(_contains_any(lower, ANALYTICS_WORDS), F.lit(ANALYTICS_ADVICE))
            .otherwise(F.lit(EXTERNAL_ADVICE)))
