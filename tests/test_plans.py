"""Plan properties: equi-joins only, no Python in the link, no dependence on partitioning."""

from __future__ import annotations

import pytest

from tether.operators.link import link_records
from tether.operators.metrics import match_summary
from tether.operators.pages import vendor_records
from tether.operators.users import join_practices, user_reference
from tether.sources.tables import read_inputs


def plan_text(df) -> str:
    import contextlib
    import io

    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def inputs(spark, data_root):
    return read_inputs(spark, str(data_root / "sf0.001"))


def test_link_plan_has_equi_joins_and_no_python(inputs):
    ref = user_reference(join_practices(inputs.users, inputs.practices))
    text = plan_text(link_records(vendor_records(inputs.vendor_page), ref, hot_rows=1))
    for banned in ("NestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython"):
        assert banned not in text


@pytest.mark.parametrize("parts", [1, 3, 17])
def test_summary_does_not_depend_on_partitioning(spark, inputs, parts):
    vp = inputs.vendor_page.repartition(parts)
    users = inputs.users.repartition(parts)
    ref = user_reference(join_practices(users, inputs.practices))
    base_ref = user_reference(join_practices(inputs.users, inputs.practices))
    got = match_summary(users, vendor_records(vp), ref).first()
    want = match_summary(inputs.users, vendor_records(inputs.vendor_page), base_ref).first()
    assert got == want
