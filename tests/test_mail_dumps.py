"""Dumps of the former export program are read back message by message."""

from __future__ import annotations

from chatsieve.sources.mail_dumps import load_mail_dumps, read_mail_dumps


def old_message(number: int, text: str, subject: str = "Some news", kind: str = "7bit", end: bool = True) -> str:
    """A made-up message in the old format."""
    line = f"------=_Part_{number}_77.99"
    return (
        f"Date: Thu, 1 Jan 1970 05:30:{number:02} +0530 (IST)\r\nFrom: ann@forum\r\nTo: user@example.com\r\nMessage-ID: {number}@forum\r\n"
        f"Subject: {subject}\r\nMIME-Version: 1.0\r\nContent-Type: charset=utf-8\r\nContent-Transfer-Encoding: 7bit\r\n\r\n"
        f"{line}\r\nContent-Type: text/plain; charset=UTF-8\r\nContent-Transfer-Encoding: {kind}\r\n\r\n{text}\r\n"
        + (f"{line}--\r\n" if end else ""))


def dump(tmp_path, name: str, *messages: str) -> None:
    (tmp_path / name).write_bytes("".join(messages).encode())


def test_messages_within_texts_start_none(spark, tmp_path):
    quoted = old_message(8, "inner\nDate: today") + "\nDate: tomorrow\nFrom: me\n------=_Part_1_1.1--\n"
    dump(tmp_path, "a.eml", old_message(1, "before"), old_message(2, "see " + quoted + old_message(9, "x", end=False) + " end"), old_message(3, "after"))
    got = {r.message_id: r for r in read_mail_dumps(spark, str(tmp_path)).collect()}
    assert sorted(got) == ["1@forum", "2@forum", "3@forum"]
    assert got["2@forum"].body.startswith("see Date: Thu, 1 Jan") and got["2@forum"].body.endswith(" x end")
    assert "Date: tomorrow From: me ------=_Part_1_1.1--" in got["2@forum"].body
    assert (got["1@forum"].body, got["3@forum"].body, got["3@forum"].created_utc) == ("before", "after", 3)


def test_texts_and_subjects_are_decoded(spark, tmp_path):
    dump(tmp_path, "a.eml", old_message(1, "wrapped\n\rtext  of\ttwo lines", "a long subject\r\n that goes on"),
         old_message(2, "caf=C3=A9 in =\r\nParis\r\n\r\n=3D", "=?UTF-8?Q?caf=C3=A9?=\r\n =?UTF-8?Q?_noir?=", "quoted-printable"))
    dump(tmp_path, "b.eml", old_message(1, "wrapped\n\rtext  of\ttwo lines", ""), old_message(4, "", ""), old_message(5, "cut off", end=False))
    table = load_mail_dumps(spark, str(tmp_path), str(tmp_path / "out" / "table"))
    assert sorted((r.message_id, r.sender, r.subject, r.created_utc, r.body) for r in table.collect()) == [
        ("1@forum", "ann@forum", "", 1, "wrapped text of two lines"),
        ("1@forum", "ann@forum", "a long subject that goes on", 1, "wrapped text of two lines"),
        ("2@forum", "ann@forum", "café noir", 2, "café in Paris ="),
        ("4@forum", "ann@forum", "", 4, ""),
        ("5@forum", "ann@forum", "Some news", 5, "cut off")]


def test_a_later_message_with_the_same_boundary_ends_one_cut_off(spark, tmp_path):
    dump(tmp_path, "a.eml", "no message\r\n", old_message(1, "cut off", end=False), old_message(2, "whole"), old_message(1, "again"))
    dump(tmp_path, "b.eml", old_message(1, "alone"), "Date: no header\r\n")
    dump(tmp_path, "empty.eml")
    got = {r.body for r in read_mail_dumps(spark, str(tmp_path)).collect()}
    assert len(got) == 2 and "alone" in got
    joined = (got - {"alone"}).pop()
    assert joined.startswith("cut off Date: Thu, 1 Jan") and " whole " in joined and joined.endswith(" again")
