"""Rules for chain rows on values that end in a line break."""

from ledgerloom.operators.quality import with_reasons
from ledgerloom.sources.tables import SCHEMAS, TRANSACTIONS


def test_a_final_line_break_is_no_part_of_an_address_or_hash(spark):
    good = ("0x" + "ab" * 32, 1, 0, "0x" + "cd" * 20, "0x", None)
    bad = [(good[0] + "\n", *good[1:]), (*good[:3], good[3] + "\n", *good[4:]), (*good[:4], "0x\n", None)]
    rows = with_reasons(spark.createDataFrame([good, *bad], SCHEMAS[TRANSACTIONS]), TRANSACTIONS).collect()
    flagged = {(r["hash"], r.to_address, r.input) for r in rows if any("time" not in reason for reason in r.reasons)}
    assert flagged == {(b[0], b[3], b[4]) for b in bad}
