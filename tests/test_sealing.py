"""Tests for encrypted tables, using the JVM cipher as a reference. All contacts are synthetic."""

import base64
import json

import pytest

from habitlens.functions.crypto import DataKey
from habitlens.sources.tables import scan_table
from tests.support import (
    OTHER_KEY,
    rows,
    reference_encrypt,
    table,
)

CONTACT = json.dumps({"name": "Zoë 🌙", "email": "zoe@example.org"})


def make_corrupt_envelopes(spark):
    valid_envelope = reference_encrypt(spark, CONTACT)
    iv, ciphertext = (base64.b64decode(valid_envelope[field]) for field in ("iv", "ct"))

    def encode_base64(data):
        return base64.b64encode(data).decode()

    return [
        valid_envelope | {"iv": None},
        valid_envelope | {"ct": None},
        valid_envelope | {"ct": ""},
        valid_envelope | {"ct": "not base64!"},
        valid_envelope | {"ct": encode_base64(ciphertext[:10])},
        valid_envelope
        | {"ct": encode_base64(bytes([ciphertext[0] ^ 1]) + ciphertext[1:])},
        {"iv": encode_base64(iv[:9]), "ct": encode_base64(iv[9:] + ciphertext)},
        reference_encrypt(spark, CONTACT, OTHER_KEY),
    ]


def test_key_must_be_32_bytes():
    with pytest.raises(ValueError, match="32 bytes"):
        DataKey.from_base64("AAAA")
