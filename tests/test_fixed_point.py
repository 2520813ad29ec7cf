from __future__ import annotations

import pytest

from gridlake.learning.ratings import driver_pace_factors, driver_strength
from gridlake.operators import fixed_point
from gridlake.storage.scratch import staged
from tests.samples import (
    make_driver_record,
    make_lap,
    make_position,
    session,
    write_feeds,
)


@pytest.mark.parametrize("model", [driver_strength, driver_pace_factors])
def test_iterations_do_not_use_broadcast_joins(
    spark, tmp_path, monkeypatch, capsys, model
):
    def explain_and_stage(df):
        df.explain()
        return staged(df)

    monkeypatch.setattr(fixed_point, "staged", explain_and_stage)
    tables = write_feeds(
        tmp_path,
        sessions=[session(1)],
        drivers=[
            make_driver_record(1, driver_number, team_name="Aurum")
            for driver_number in (1, 2)
        ],
        laps=[
            make_lap(1, driver_number, n, 90.0 + driver_number)
            for driver_number in (1, 2)
            for n in range(1, 6)
        ],
        positions=[
            make_position(1, driver_number, driver_number) for driver_number in (1, 2)
        ],
    )
    assert model(spark, tables).count() == 2
    plans = capsys.readouterr().out
    assert "Join" in plans and "Broadcast" not in plans
