"""AES-256-GCM envelopes: a 12-byte ``iv`` and ``ct`` (ciphertext plus auth tag), both in base64."""

from __future__ import annotations

import base64
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from habitlens.functions.columns import ColumnOrName

KEY_BYTES = 32
IV_BYTES = 12


@dataclass(frozen=True)
class DataKey:
    """A 256-bit key that is not exposed in reprs, query plans or event logs."""

    material: bytes = field(repr=False)

    def __post_init__(self) -> None:
        if len(self.material) != KEY_BYTES:
            raise ValueError(
                f"a data key has {KEY_BYTES} bytes, not {len(self.material)}"
            )

    @classmethod
    def from_base64(cls, encoded: str) -> DataKey:
        """Decode a key from a base64 string."""
        return cls(base64.b64decode(encoded.strip(), validate=True))

    def as_column(self, spark: SparkSession) -> Column:
        """Return the key as a scalar subquery, since query plans show literals but not row data."""
        return spark.createDataFrame(pa.table({"key": [self.material]})).scalar()


def _to_base64(data: Column) -> Column:
    return F.replace(F.base64(data), F.lit("\r\n"))


def _from_base64(text: ColumnOrName) -> Column:
    return F.try_to_binary(text, F.lit("base64"))


def encrypt_rows(df: DataFrame, plaintext: Column, key: DataKey) -> DataFrame:
    """Encrypt each row with a fresh IV, adding ``iv`` and ``ct`` (both null for null plaintext)."""
    encrypted = F.aes_encrypt(plaintext.cast("binary"), key.as_column(df.sparkSession))
    # Spark treats aes_encrypt as deterministic and may evaluate it once per use, which would pair
    # one message's IV with another's ciphertext. A generator is evaluated exactly once.
    encrypted_df = df.withColumn("_message", F.explode(F.array(encrypted)))
    envelope = {
        "iv": _to_base64(F.substring("_message", 1, IV_BYTES)),
        "ct": _to_base64(F.substr("_message", F.lit(IV_BYTES + 1))),
    }
    return encrypted_df.withColumns(envelope).drop("_message")


def try_decrypt(iv: ColumnOrName, ct: ColumnOrName, key: Column) -> Column:
    """Decrypt to bytes; return null for a corrupt or tampered envelope, or the wrong key."""
    nonce = _from_base64(iv)
    message = F.concat(F.when(F.length(nonce) == IV_BYTES, nonce), _from_base64(ct))
    return F.try_aes_decrypt(message, key)


def try_decrypt_text(iv: ColumnOrName, ct: ColumnOrName, key: Column) -> Column:
    """Decrypt to a string; return null if decryption fails or the result is not valid UTF-8."""
    return F.try_validate_utf8(try_decrypt(iv, ct, key).cast("string"))
