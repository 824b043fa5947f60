SELECT entityid, approveddate, financialcontext, financialid, entityversion FROM decoded_ratings
