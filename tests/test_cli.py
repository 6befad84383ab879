"""The command line runs the refresh and the checks over stored raw tables."""

from revbridge.__main__ import main
from revbridge.sources.marts import read_mart
from tests import fixtures as fx


def test_refresh_and_months_from_the_command_line(spark, tmp_path, capsys):
    raw = str(tmp_path / "raw")
    for name, df in fx.raw_tables(spark).as_dict().items():
        df.write.parquet(f"{raw}/{name}.parquet")
    marts = str(tmp_path / "marts")
    window = ["--start", "2023-01-01", "--end", "2023-06-01"]
    main(["refresh", "--raw", raw, "--marts", marts, *window])
    assert "fct_mrr_waterfall_monthly" in capsys.readouterr().out
    main(["months", "--raw", raw, "--marts", marts, "--refresh-month", "2023-04-01", *window])
    assert read_mart(spark, marts, "fct_mrr_waterfall").count() == 36
    main(["checks", "--raw", raw, *window])
    assert "raw_feature_usage" in capsys.readouterr().out
