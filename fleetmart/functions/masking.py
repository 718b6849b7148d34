"""Column masking policies.

A policy maps column names to maskers; a masker turns a ``Column`` into its
masked ``Column``. Everything is a native expression, so masking runs inside
the same job as the data it protects, before any row leaves it.

* :func:`constant` - every row gets the same value (NULLs too).
* :func:`token`    - an opaque, deterministic token: NULL stays NULL, equal
  inputs give equal tokens, different inputs different tokens (SHA-256), and
  the token never equals or contains its input.
* :func:`keep_last` - keep the last ``n`` characters, replace the rest, same length.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetmart.session import shared_dir

Masker = Callable[[Column], Column]

#: Session setting with the secret that tokens are salted with.
SALT_CONF = "fleetmart.masking.salt"
# Tokens are written with these sixteen letters instead of hex digits, so a
# token holds no digits and no upper-case letters and cannot contain a code,
# plate or VIN.
TOKEN_ALPHABET = "ghijklmnopqrstuv"
TOKEN_PREFIX = "tk_"
# For the rare short input that its token would contain: none of the letters above.
OTHER_ALPHABET = "abcdefwxyzABCDEF"


def constant(value: str = "MASKED") -> Masker:
    """Replace every value, NULL included, by ``value``."""
    return lambda c: F.lit(value)


def session_salt() -> str:
    """The salt that the session sets, or else a random one kept in the shared folder.

    So tokens are the same in every run that uses the same folder. Whoever may not
    learn which values tokens stand for must not be able to read that folder, or the
    setting should name a secret instead.
    """
    spark = SparkSession.getActiveSession()
    if spark is None:
        raise RuntimeError(f"masking needs a Spark session, for the salt in {SALT_CONF} or its shared folder")
    return spark.conf.get(SALT_CONF, None) or _stored_salt(spark, f"{shared_dir(spark)}/fleetmart/masking_salt")


_STORED: dict[str, str] = {}


def _stored_salt(spark: SparkSession, path: str) -> str:
    if path not in _STORED:
        # "ignore" leaves the salt of an earlier run as it is.
        spark.createDataFrame([(secrets.token_hex(16),)], "salt string").coalesce(1).write.mode("ignore").text(path)
        _STORED[path] = spark.read.text(path).agg({"value": "min"}).first()[0]
    return _STORED[path]


def token(salt: str | None = None) -> Masker:
    """Salted SHA-256 token; NULL stays NULL. The salt is :func:`session_salt` unless given.

    Should the token contain its input (possible only for a short input made of
    the token's own letters), it is written with other letters.
    """
    def mask(c: Column) -> Column:
        v = c.cast("string")
        secret = salt or session_salt()

        digest = F.sha2(F.concat(F.lit(secret + "|"), v), 256)
        usual = F.concat(F.lit(TOKEN_PREFIX), F.translate(digest, "0123456789abcdef", TOKEN_ALPHABET))
        other = F.translate(digest, "0123456789abcdef", OTHER_ALPHABET)
        # Writing a token takes longest, so only inputs of its own letters are searched for in it.
        searched = v.rlike(f"^[{TOKEN_PREFIX}{TOKEN_ALPHABET}]*$")
        return F.when(v.isNull(), F.lit(None).cast("string")) \
                .when(searched & (F.instr(usual, v) > 0), other).otherwise(usual)
    return mask


def keep_last(n: int = 3, fill: str = "X") -> Masker:
    """Keep the last ``n`` characters, replacing each earlier one by ``fill``; NULL stays NULL."""
    def mask(c: Column) -> Column:
        v = c.cast("string")
        hidden = F.greatest(F.length(v) - F.lit(n), F.lit(0))
        return F.concat(F.repeat(F.lit(fill), hidden), F.right(v, F.lit(n)))
    return mask


def mask_columns(df: DataFrame, policy: Mapping[str, Masker]) -> DataFrame:
    """Apply ``policy`` to the columns it names (absent names are ignored), in one projection."""
    by_lower = {name.lower(): m for name, m in policy.items()}
    out = []
    for c in df.columns:
        masker = by_lower.get(c.lower())
        out.append(masker(F.col(c)).alias(c) if masker else F.col(c))
    return df.select(*out)


def default_policy(salt: str | None = None) -> dict[str, Masker]:
    """Customer names redacted; customer IDs, normalised names, VINs and plates tokenised."""
    tok = token(salt)
    return {
        "ACCOUNT_NAME": constant(), "ACCOUNTNAME_NVA": constant(), "CUSTOMER_NAME": constant(),
        "THA_NORMALIZED_NAME": tok, "CUSTOMER_ID": tok, "VIN": tok, "CD_PLATE": tok, "PLATE": tok,
    }
