SELECT dmdid, tariff_category FROM tariff_cat
