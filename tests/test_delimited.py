"""Text exports with differing headers."""

from maternis.sources import delimited


def test_exports_are_found_by_name_and_loaded_once(spark, tmp_path):
    # Rows made up for the test.
    folder, staging = tmp_path / "exports", str(tmp_path / "staging")
    folder.mkdir()
    (folder / "sisvan_estado_nutricional_2015.csv").write_text(
        "ROW_ID;NU_PESO;DS_IMC_PRE_GESTACIONAL;CO_ESTADO_NUTRI_ADULTO;CO_ESTADO_NUTRI_IMC_SEMGEST\n"
        '1;70,5;24,1;"Eutrófico; ""bom""";x\n2;61;22;;Sobrepeso\n3;61;0;Obesidade;\n', encoding="latin-1")
    delimited.load_exports(spark, str(folder), staging)
    (folder / "sisvan_estado_nutricional_2016.csv").write_text(
        "ds_imc_pre_gestacional;row_id;co_estado_nutri_imc_semgest\n23;4;Adequado\n", encoding="latin-1")
    assert [tuple(r) for r in delimited.load_exports(spark, str(folder), staging).collect()] == [
        ("sisvan_estado_nutricional_2016.csv", 1)]
    assert delimited.load_exports(spark, str(folder), staging).isEmpty()
    rows = {r["row_id"]: r for r in delimited.loaded_visits(spark, staging).collect()}
    assert sorted(rows) == [1, 2, 4]
    assert rows[1]["ds_st_nutricional"] == 'Eutrófico; "bom"' and rows[1]["nu_peso"] == 70.5
    assert rows[2]["ds_st_nutricional"] is None and rows[4]["ds_st_nutricional"] == "Adequado"
    assert rows[4]["ano"] == 2016 and rows[4]["source_file"] == "sisvan_estado_nutricional_2016.csv"
