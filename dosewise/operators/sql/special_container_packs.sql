SELECT b.dmdid, b.apid, pk.appid, p.display_name
FROM bridge b JOIN ampp pk ON pk.apid = b.apid JOIN products p ON p.dmdid = b.dmdid
WHERE pk.reimb_info.spec_contcd = 1
