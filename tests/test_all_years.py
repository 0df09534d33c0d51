"""Old and new layout in one table."""

import datetime
from laborlake.plans.all_years import write_all_years

OLD = "competencia_declarada bigint, uf bigint, municipio bigint, cbo_2002_ocupacao bigint, cnae_2_0_subclas bigint, idade bigint, qtd_hora_contrat bigint, salario_mensal string, saldo_mov bigint"
NEW = "competenciamov bigint, uf bigint, municipio bigint, cbo2002ocupacao bigint, subclasse bigint, idade bigint, horascontratuais string, salario string, saldomovimentacao bigint"
COLUMNS = ["origem", "data_movimentacao", "uf", "localizacao_id", "ocupacao_id", "subclasse", "idade", "horascontratuais", "salario", "admissoes", "desligamentos", "ano", "mes"]


def test_both_layouts_share_columns_and_rules(spark, tmp_path):
    # made-up movements with values outside the rules
    old = spark.createDataFrame([(201002, 35, 351307, 1, 2, 30, 44, "1932,79", 1), (201013, 35, 1, 1, 2, 30, 2**40, "abc", -1), (None,) * 9], OLD)
    new = spark.createDataFrame([(202011, 35, 351307, 1, 2, 30, "37,50", " 1500,00", 1), (202011, 35, 351307, 1, 2, 30, "37,50", " 1500,00", 1), (None, 35, 1, 1, 2, 30, "", "1.234,56", 0)], NEW)
    table = write_all_years(spark, old, new, str(tmp_path / "all"))
    assert table.columns == COLUMNS
    day = datetime.date
    want = [
        ("antigo", day(2010, 2, 1), 35, 351307, 1, 2, 30, 44, 1932.79, 1, 0, "2010", "2"),
        ("antigo", None, 35, 1, 1, 2, 30, None, None, 0, 1, None, None),
        ("antigo", *[None] * 8, 0, 1, None, None),
        *[("novo", day(2020, 11, 1), 35, 351307, 1, 2, 30, 37, 1500.0, 1, 0, "2020", "11")] * 2,
        ("novo", None, 35, 1, 1, 2, 30, None, None, 0, 1, None, None),
    ]
    assert sorted(map(str, map(tuple, table.collect()))) == sorted(map(str, want))
    # a new run replaces every partition, also those without rows now
    assert write_all_years(spark, old.limit(0), new.where("uf = 0"), str(tmp_path / "all")).count() == 0


def test_years_are_pruned(spark, tmp_path):
    old = spark.createDataFrame([(201000 + m, 35, 1, 1, 2, 30, 44, "1", 1) for m in range(1, 13)], OLD)
    table = write_all_years(spark, old, spark.createDataFrame([], NEW), str(tmp_path / "all"))
    some = table.where("ano = '2010' and mes = '3'")
    assert "PartitionFilters: [isnotnull(ano" in some._jdf.queryExecution().toString() and len(some.inputFiles()) == 12
    assert [r["data_movimentacao"].month for r in some.collect()] == [3]
