import pytest

from lakeforge.plans.retail import star


def test_calendar_shape(spark):
    cal = star.dim_calendar(spark).collect()
    assert len(cal) == 1096
    first = cal[0]
    assert first.id_date_dim == 20220101 and first.nom_mois == "Janvier"
    assert first.jour_semaine == 6 and first.nom_jour == "Samedi"
    leap = [r for r in cal if r.id_date_dim == 20240229][0]
    assert leap.trimestre == 1 and leap.nom_jour == "Jeudi"
