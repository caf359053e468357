SELECT dmdid, apid FROM bridge
