"""Extract the date, subject, media types and one attachment from an email.

The ``email`` package scans every line and rebuilds a header's parse tree on each access. To avoid that overhead,
well-formed emails are split directly at their MIME boundaries, and all others fall back to that package.
"""

from __future__ import annotations

import re
import sys
from binascii import a2b_base64
from collections.abc import Iterator
from datetime import datetime
from email import message_from_bytes, policy
from email.utils import parsedate_to_datetime

from pyspark import cloudpickle

# Date, subject, media types of the leaf parts, and attachment.
Mail = tuple[datetime | None, str, list[str], bytes | None]

_HEADER_BLOCK = re.compile(r"(?:[!-9;-~]++:[\t -~]*+\n(?:[ \t][\t -~]*+\n)*+)*+\n")
_HEADER = re.compile(r"([^:]+):[ \t]*(.*)\n")
_PARAMETER = re.compile(r';[ \t]*([\w-]+)=(?:([\w.+-]+)|"([^"\\;]*)")')
_MEDIA_TYPE = re.compile(rf"([\w.+-]+/[\w.+-]+)((?:{_PARAMETER.pattern})*)")


def read_mail(raw: bytes, media_type: str) -> Mail:
    """Parse an email and decode its first part of the given media type."""
    try:
        return _parse_well_formed(raw, media_type)
    except (ValueError, KeyError):
        return _parse_with_stdlib(raw, media_type)


def _parse_with_stdlib(raw: bytes, media_type: str) -> Mail:
    mail = message_from_bytes(raw, policy=policy.default)
    parts = [
        (part.get_content_type(), part)
        for part in mail.walk()
        if not part.is_multipart()
    ]
    attachments = (
        part.get_payload(decode=True)
        for part_type, part in parts
        if part_type == media_type
    )
    sent_at = getattr(mail["Date"], "datetime", None)
    return (
        sent_at,
        str(mail.get("Subject", "")),
        [part_type for part_type, _ in parts],
        next(attachments, None),
    )


def _parse_well_formed(raw: bytes, media_type: str) -> Mail:
    headers, body = _split_headers_and_body(
        b"\n".join(raw.splitlines()).decode("latin-1")
    )
    parts = list(_iter_leaf_parts(headers, body))
    subject = headers["subject"]
    attachments = (
        _decode_body(encoding, text)
        for part_type, encoding, text in parts
        if part_type == media_type
    )
    subject = (
        str(policy.default.header_factory("subject", subject))
        if "=?" in subject
        else subject
    )
    return (
        parsedate_to_datetime(headers["date"]),
        subject,
        [part_type for part_type, _, _ in parts],
        next(attachments, None),
    )


def _split_headers_and_body(part: str) -> tuple[dict[str, str], str]:
    """Return the unfolded headers and the body, keeping the first occurrence of a duplicate header."""
    if not (header_block := _HEADER_BLOCK.match(part)):
        raise ValueError("unusual headers")
    headers = _HEADER.findall(header_block[0].replace("\n ", " ").replace("\n\t", "\t"))
    return {name.lower(): value for name, value in reversed(headers)}, part[
        header_block.end() :
    ]


def _iter_leaf_parts(
    headers: dict[str, str], body: str
) -> Iterator[tuple[str, str, str]]:
    """Yield the media type, transfer encoding and body of each leaf part."""
    type_match = _MEDIA_TYPE.fullmatch(headers.get("content-type", "text/plain"))
    if not type_match or (part_type := type_match[1].lower()).startswith(
        ("message/", "multipart/digest")
    ):
        raise ValueError("unusual media type")
    if not part_type.startswith("multipart/"):
        yield part_type, headers.get("content-transfer-encoding", ""), body
        return
    parameters = _PARAMETER.findall(type_match[2])
    [boundary] = (
        unquoted or quoted
        for name, unquoted, quoted in parameters
        if name.lower() == "boundary"
    )
    _, *parts, closing = f"\n{body}".split(f"\n--{boundary}")
    if not boundary or boundary != boundary.strip(" \t<") or "=?" in type_match[2]:
        raise ValueError("unusual boundary")
    if {part[:1] for part in parts} != {"\n"} or closing[:3] not in ("--", "--\n"):
        raise ValueError("unusual boundary lines")
    for part in parts:
        yield from _iter_leaf_parts(*_split_headers_and_body(part[1:]))


def _decode_body(encoding: str, body: str) -> bytes:
    if encoding.lower() != "base64":
        raise ValueError("unusual encoding")
    return a2b_base64(body.replace("\n", ""), strict_mode=True)


# Pickle this module by value so that it does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
