"""Send emails with attachments from the executors, to avoid routing files through a single machine.

Attachments are streamed, so a file of any size uses a few megabytes of memory. Only the mail server limits their size.
"""

import base64
import mimetypes
import os
import re
import smtplib
import ssl
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from email.errors import MessageError
from email.message import EmailMessage
from email.policy import SMTP, SMTPUTF8
from email.utils import formatdate
from typing import Protocol
from uuid import uuid4

from pyspark.sql import DataFrame

from rollcall.sinks.task_files import create_file, exists, open_file
from rollcall.sinks.task_rows import map_rows
from rollcall.storage.folders import qualify_path

OUTCOME_SCHEMA = "message_id string, branch_id bigint, recipient string, subject string, status string, error string"

_ADDRESS_PATTERN = re.compile(r"[^@\s,;<>]+@[^@\s,;<>]+")

# Each base64 line encodes 57 bytes.
_CHUNK_BYTES = 57 * 2**14


@dataclass(frozen=True)
class OutgoingMessage:
    """A message with lazily read attachments. Each file in ``paths`` is inserted between two ``frame`` parts."""

    message_id: str
    sender: str
    recipient: str
    frame: Sequence[bytes]
    paths: Sequence[str]

    def chunks(self) -> Iterator[bytes]:
        """Yield the serialized message in chunks that end on line boundaries."""
        yield self.frame[0]
        for path, frame_part in zip(self.paths, self.frame[1:], strict=True):
            with open_file(path) as file:
                for offset in range(0, file.size(), _CHUNK_BYTES):
                    yield _encode_base64(file.read_at(_CHUNK_BYTES, offset))
            yield frame_part


class Transport(Protocol):
    """Sends one message, raising ``OSError`` on failure. Implementations are pickled and run on executors."""

    def send(self, message: OutgoingMessage) -> None: ...


@dataclass(frozen=True)
class OutboxTransport:
    """Writes each message as ``<message_id>.eml`` to a fully qualified folder, for relay or manual pickup."""

    folder: str

    def send(self, message: OutgoingMessage) -> None:
        with create_file(f"{self.folder}/{message.message_id}.eml") as file:
            file.writelines(message.chunks())


@dataclass(frozen=True)
class SmtpTransport:
    """Submits each message to an SMTP server over TLS.

    The secret is never serialized with a task: executors read it from the environment variable named by
    ``secret_variable``. It is a password, or an OAuth 2.0 access token if ``oauth`` is set.
    """

    host: str
    port: int = 587
    user: str | None = None
    secret_variable: str = "SMTP_SECRET"
    oauth: bool = False
    timeout_seconds: float = 60

    def send(self, message: OutgoingMessage) -> None:
        with smtplib.SMTP(
            self.host, self.port, timeout=self.timeout_seconds
        ) as connection:
            connection.starttls(context=ssl.create_default_context())
            connection.ehlo()
            if self.user:
                self._sign_in(connection, os.environ[self.secret_variable])
            options = (
                [] if (message.sender + message.recipient).isascii() else ["SMTPUTF8"]
            )
            _check_smtp_reply(connection.mail(message.sender, options), 250)
            _check_smtp_reply(connection.rcpt(message.recipient), 250, 251)
            # Stream DATA manually, because smtplib's implementation needs the whole message in memory.
            _check_smtp_reply(connection.docmd("DATA"), 354)
            for chunk in message.chunks():
                connection.send(re.sub(rb"(?m)^\.", b"..", chunk))
            _check_smtp_reply(connection.docmd("."), 250)

    def _sign_in(self, connection: smtplib.SMTP, secret: str) -> None:
        if self.oauth:
            auth_string = f"user={self.user}\x01auth=Bearer {secret}\x01\x01"
            connection.auth(
                "XOAUTH2", lambda challenge=None: "" if challenge else auth_string
            )
        else:
            connection.login(self.user, secret)


@dataclass(frozen=True)
class Mailer:
    """Email delivery settings: transport, sender address and maximum concurrent connections."""

    transport: Transport
    sender: str = "reports@example.org"
    connections: int = 8


def send_messages(
    messages: DataFrame, mailer: Mailer, receipts_folder: str
) -> DataFrame:
    """Lazily send the messages, returning one outcome row per message.

    Each message has ``message_id``, ``branch_id``, ``recipient``, ``subject``, an HTML ``body``, and its
    attachment names and locations in ``attachments`` and ``paths``. The status is ``sent``, ``failed`` (with
    the error) or ``already_sent``. Each send writes a receipt, which makes task retries and reruns idempotent.
    Only a crash between sending and writing the receipt causes a duplicate, with the same Message-ID.
    """
    receipts_folder = qualify_path(messages.sparkSession, receipts_folder)

    def deliver_message(row: dict) -> list[dict]:
        receipt_path = f"{receipts_folder}/{row['message_id']}"
        if exists(receipt_path):
            return [row | {"status": "already_sent"}]
        try:
            mailer.transport.send(compose_message(row, mailer.sender))
        except (OSError, ValueError, MessageError) as error:
            return [
                row | {"status": "failed", "error": f"{type(error).__name__}: {error}"}
            ]
        with create_file(receipt_path) as file:
            file.write(formatdate().encode())
        return [row | {"status": "sent"}]

    return map_rows(
        messages.repartition(mailer.connections, "message_id"),
        deliver_message,
        OUTCOME_SCHEMA,
    )


def compose_message(row: dict, sender: str) -> OutgoingMessage:
    """Build a message from a row. Raises ``ValueError`` if it is undeliverable as given."""
    recipient = row["recipient"].strip()
    if not _ADDRESS_PATTERN.fullmatch(recipient):
        raise ValueError(f"{row['recipient']!r} is not a mail address")
    message = EmailMessage(policy=SMTP if recipient.isascii() else SMTPUTF8)
    message["From"] = sender
    (from_address,) = message["From"].addresses
    message["To"] = recipient
    message["Subject"] = _to_single_line(row["subject"])
    message["Date"] = formatdate()
    message["Message-ID"] = f"<{row['message_id']}@{from_address.domain}>"
    message.set_content(row["body"], subtype="html")

    placeholder = uuid4().bytes
    for name, path in zip(row["attachments"], row["paths"], strict=True):
        maintype, subtype = (
            mimetypes.guess_type(path)[0] or "application/octet-stream"
        ).split("/")
        message.add_attachment(
            placeholder,
            maintype=maintype,
            subtype=subtype,
            filename=_to_single_line(name),
        )
    frame = message.as_bytes().split(_encode_base64(placeholder))
    return OutgoingMessage(
        row["message_id"], from_address.addr_spec, recipient, frame, row["paths"]
    )


def _encode_base64(data: bytes) -> bytes:
    return base64.encodebytes(data).replace(b"\n", b"\r\n")


def _check_smtp_reply(reply: tuple[int, bytes], *expected_codes: int) -> None:
    if reply[0] not in expected_codes:
        raise smtplib.SMTPResponseException(*reply)


def _to_single_line(text: str) -> str:
    return " ".join(text.splitlines())
