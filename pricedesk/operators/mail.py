"""Build MIME notification emails for a mail server to pick up. This module does not send them."""

from __future__ import annotations

from email.message import EmailMessage
from email.policy import SMTP
from email.utils import parseaddr

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORKBOOK_MEDIA_TYPE = (
    "application/vnd.openxmlformats-officedocument.spreadsheetml.sheet"
)
GREETING = "Today's prices are below. The attached workbook also lists their sources."
PLAIN_TEXT = "Today's prices and their sources are in the attached workbook."

# Every part is base64-encoded, and base64 has no '_', so content cannot collide with a MIME boundary.
_PARTS, _BODIES = "=_part", "=_body"


def format_address_headers(sender: str, to: str, cc: str = "") -> str:
    """Format the From, To and Cc headers from comma-separated addresses. Values containing line breaks are rejected."""
    headers = EmailMessage(SMTP)
    for name, addresses in (("From", sender), ("To", to), ("Cc", cc)):
        if addresses:
            headers[name] = addresses
    return headers.as_string().rstrip()


def compose_emails(reports: DataFrame, sender: str, to: str, cc: str = "") -> DataFrame:
    """Build a MIME ``message`` from each report's ``html`` table and its workbook's ``file_name`` and ``content``.

    The message has a plain-text body, the table as its HTML alternative, and the workbook as an attachment.
    The Date header is ``launched_at``, interpreted as UTC.
    """
    subject = F.format_string(
        "Prices of feed %d, %s", "feed_id", F.col("run_date").cast("string")
    )
    date_header = F.to_csv(
        F.struct("launched_at"), {"timestampNTZFormat": "dd MMM yyyy HH:mm:ss '+0000'"}
    )
    domain = parseaddr(sender)[1].rpartition("@")[2]
    html_body = F.concat(
        F.lit(f"<html><body><p>{GREETING}</p>"), "html", F.lit("</body></html>")
    )
    attachment_disposition = F.format_string('attachment; filename="%s"', "file_name")
    lines = [
        F.lit(format_address_headers(sender, to, cc)),
        F.concat(F.lit("Subject: "), subject),
        F.concat(F.lit("Date: "), date_header),
        F.format_string(
            "Message-ID: <prices.%d.%d@%s>", "feed_id", "run_id", F.lit(domain)
        ),
        F.lit("MIME-Version: 1.0"),
        F.lit(f'Content-Type: multipart/mixed; boundary="{_PARTS}"'),
        F.lit(
            f'\r\n--{_PARTS}\r\nContent-Type: multipart/alternative; boundary="{_BODIES}"'
        ),
        *_mime_part(
            _BODIES, "text/plain; charset=utf-8", F.lit("inline"), F.lit(PLAIN_TEXT)
        ),
        *_mime_part(_BODIES, "text/html; charset=utf-8", F.lit("inline"), html_body),
        F.lit(f"--{_BODIES}--"),
        *_mime_part(
            _PARTS, WORKBOOK_MEDIA_TYPE, attachment_disposition, F.col("content")
        ),
        F.lit(f"--{_PARTS}--\r\n"),
    ]
    emails = reports.withColumns(
        {"subject": subject, "message": F.concat_ws("\r\n", *lines)}
    )
    return emails.select(
        "feed_id",
        "run_date",
        "run_id",
        "launched_at",
        "subject",
        "file_name",
        "message",
    )


def _mime_part(
    boundary: str, media_type: str, disposition: Column, content: Column
) -> list[Column]:
    return [
        F.lit(
            f"\r\n--{boundary}\r\nContent-Type: {media_type}\r\nContent-Transfer-Encoding: base64"
        ),
        F.concat(F.lit("Content-Disposition: "), disposition, F.lit("\r\n")),
        F.base64(content.cast("binary")),
    ]
