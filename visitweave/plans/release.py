"""Pseudonymisation of episodes for release to researchers."""

import hashlib
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    conv,
    encode,
    lit,
    sha2,
    shiftright,
    substring,
    unhex,
    when,
)

from visitweave.functions.clinical import age_band
from visitweave.functions.times import add_seconds
from visitweave.rules import SECONDS_PER_DAY
from visitweave.schema import SEPARATION
from visitweave.storage import require_separate_output, save_new_table
from visitweave.visits import Visits

# Primary key of a released row, and its join key to the re-identification table.
RELEASE_KEY = ["pseudonym", "enctr", "enctr_episode"]
MAX_SHIFT_WEEKS = 26
TOP_AGE_BAND = 90
MIN_SECRET_BYTES = 16
SECRET_VARIABLE = "VISITWEAVE_RELEASE_SECRET"

_SHA256_BLOCK_BYTES = 64
_SHIFTED_COLUMN_MAP = {
    "arrival_dtg": "shifted_arrival",
    "enctr_start_date": "shifted_start",
    "enctr_disch_date": "shifted_disch",
}


class Release(NamedTuple):
    """Rows for researchers, and the re-identification table restricted to the data custodian."""

    rows: DataFrame
    key: DataFrame


def hmac_sha256(secret: bytes, message: Column) -> Column:
    """Return the hex-encoded HMAC-SHA256 of a string column."""
    key = (
        hashlib.sha256(secret).digest() if len(secret) > _SHA256_BLOCK_BYTES else secret
    )
    inner_key, outer_key = (
        lit(bytes(byte ^ pad for byte in key.ljust(_SHA256_BLOCK_BYTES, b"\0")))
        for pad in (0x36, 0x5C)
    )
    digest = unhex(sha2(concat(inner_key, encode(message, "UTF-8")), 256))
    return sha2(concat(outer_key, digest), 256)


def release_episodes(
    visits: Visits, secret: bytes, release_path: str, key_path: str
) -> Release:
    """Write the valid episodes in pseudonymised form, along with their re-identification table.

    Ages are banded. All of a patient's timestamps shift forward or back by the same 1 to 26 whole
    weeks, preserving intervals, weekdays and times of day. The pseudonym and shift are separate
    keyed hashes of the patient number: both are deterministic for a given secret, and neither
    reveals the other. Rows are sorted by pseudonym so that row order leaks no information.

    Both output folders must be new, and no data linking the two is left elsewhere. Spark's event
    log exposes the secret through query plans, so protect it like the re-identification table.
    """
    if len(secret) < MIN_SECRET_BYTES:
        raise ValueError(f"The secret needs at least {MIN_SECRET_BYTES} bytes.")
    spark = visits.raw.sparkSession
    require_separate_output(spark, release_path, key_path)
    require_separate_output(spark, key_path, release_path)

    def hash_ppn(purpose: str) -> Column:
        return hmac_sha256(
            secret, concat(lit(f"{purpose}:"), col("ppn").cast("string"))
        )

    shift_hash = conv(substring(hash_ppn("shift"), 1, 12), 16, 10).cast("bigint")
    shift_weeks = (shiftright(shift_hash, 1) % MAX_SHIFT_WEEKS + 1) * (
        shift_hash % 2 * 2 - 1
    )
    band = age_band(col("age_recode"))
    passthrough_columns = (
        "triage_chr",
        SEPARATION,
        "enctr",
        "enctr_episode",
        "max_episodes",
    )
    episodes = visits.encounters("age_recode", "triage_chr", SEPARATION)
    episodes = episodes.with_columns(
        {"shift": shift_weeks * 7 * SECONDS_PER_DAY}
    ).select(
        "source_row",
        "ppn",
        substring(hash_ppn("pseudonym"), 1, 32).alias("pseudonym"),
        *(
            add_seconds(col(source), col("shift")).alias(target)
            for source, target in _SHIFTED_COLUMN_MAP.items()
        ),
        when(band > TOP_AGE_BAND, TOP_AGE_BAND).otherwise(band).alias("age_band"),
        *passthrough_columns,
    )
    key_df = save_new_table(
        episodes.select(*RELEASE_KEY, "source_row", "ppn"), key_path
    )
    release_df = save_new_table(
        episodes.drop("source_row", "ppn").orderBy(*RELEASE_KEY), release_path
    )
    return Release(release_df, key_df)
